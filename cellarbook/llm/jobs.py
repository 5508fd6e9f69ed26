"""Jobs that run each operator on the full tables in a data directory and return one flat row per document."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from cellarbook.llm.decontamination import find_contamination
from cellarbook.llm.documents import select_ids_and_texts, read_table
from cellarbook.llm.language import identify_languages, extract_language_features
from cellarbook.llm.language_model import fit_language_model
from cellarbook.llm.licenses import scan_licenses
from cellarbook.llm.mixing import Mix, cyclic_weights
from cellarbook.llm.multiset_hash import MultisetHash, to_hex
from cellarbook.llm.repeats import remove_repeats
from cellarbook.llm.secret_scan import LITERAL, scan_secrets
from cellarbook.llm.simhash import near_duplicate_groups
from cellarbook.llm.token_counts import count_tokens, sentences
from cellarbook.llm.token_store import TokenStore
from cellarbook.llm.tokenizing import tokenizer_file
from cellarbook.operators.sizing import repartition_if_small

TOKENIZER = "word_bpe_49k.json"
END_ID = 1
COUNTING_VOCABULARY = "byte_bpe_50k.tiktoken"

SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MAX_EPOCHS = 2.0


def token_files(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as token IDs for random access, and return each document's offset and checksum."""
    return write_token_files(
        read_table(spark, data_dir, "documents"), output, tokenizer_dir
    )


def write_token_files(
    documents: DataFrame, output: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write a token store and read back each document's ``start``, ``n_tokens`` and ``ids_crc32``."""
    store = TokenStore(documents.sparkSession, output)
    store.write(documents, tokenizer_file(TOKENIZER, tokenizer_dir), end_id=END_ID)
    return store.documents().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def license_labels(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.8
) -> DataFrame:
    """Label each document with the licenses that it names or quotes.

    The ``base`` columns cover exact phrase matches. ``score`` is 1 if any exist, otherwise the highest containment.
    """
    scanned = scan_licenses(
        read_table(spark, data_dir, "documents"), threshold=threshold
    )
    max_containment = coalesce(array_max("matches.containment"), lit(0.0))
    return scanned.select(
        "doc_id",
        "n_words",
        _array_size("places").alias("n_base"),
        array_min("places.word").alias("first_word"),
        array_max("places.word").alias("last_word"),
        _join_labels(col("places.label")).alias("base_labels"),
        _join_labels(concat("places.label", "matches.label")).alias("labels"),
        when(size("places") > 0, 1.0).otherwise(max_containment).alias("score"),
    )


def repeated_passages(
    spark: SparkSession, data_dir: str, *, min_bytes: int = 200
) -> DataFrame:
    """Remove every passage that is duplicated in the corpus, and report how much is removed from each document."""
    deduplicated = remove_repeats(
        read_table(spark, data_dir, "documents"), min_bytes=min_bytes
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        _array_size("removed").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str, *, seed: int = 0) -> DataFrame:
    """Mix the sources to their target weights, and report the number of words sampled from each document."""
    return build_standard_mix(read_table(spark, data_dir, "documents"), seed).shares()


def build_standard_mix(documents: DataFrame, seed: int = 0) -> Mix:
    return Mix(
        documents,
        cyclic_weights(SOURCE_WEIGHTS),
        share=MIX_SHARE,
        max_epochs=MAX_EPOCHS,
        seed=seed,
    )


def secret_spans(
    spark: SparkSession, data_dir: str, *, min_score: float = 0.5
) -> DataFrame:
    """Report the locations of credentials in each document without exposing their values.

    ``spans`` lists every finding as ``kind:start:end``. ``base_sha256`` is a digest of the fixed-pattern spans only.
    """

    def count_findings(kind: str) -> Column:
        return _array_size(
            F.filter("findings", lambda finding: finding["kind"] == kind)
        ).alias(f"n_{kind}")

    def format_spans(findings: Column) -> Column:
        return array_join(
            transform(
                findings, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])
            ),
            ",",
        )

    pattern_findings = F.filter("findings", lambda finding: finding["kind"] != LITERAL)
    return scan_secrets(
        read_table(spark, data_dir, "documents"), min_score=min_score
    ).select(
        "doc_id",
        *map(count_findings, ["assign", "access", "hex"]),
        sha2(format_spans(pattern_findings), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
        count_findings(LITERAL),
    )


def sentence_token_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    rule: str = "majority",
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count each document's tokens, and attribute them to its sentences."""
    ranks_path = tokenizer_file(COUNTING_VOCABULARY, tokenizer_dir)
    token_counts = count_tokens(
        read_table(spark, data_dir, "documents"),
        sentences("text"),
        ranks_path,
        rule=rule,
    )
    return token_counts.select(
        "doc_id",
        "n_tokens",
        "n_crossing",
        _array_size("sections").alias("n_sentences"),
        col("sections.end").alias("sentence_ends"),
        col("sections.tokens").alias("sentence_tokens"),
    )


def near_duplicates(
    spark: SparkSession, data_dir: str, *, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Group near-duplicate documents into connected components by the Hamming distance of their SimHashes."""
    documents = read_table(spark, data_dir, "documents")
    groups = near_duplicate_groups(
        documents, shingle_words=shingle_words, max_distance=max_distance
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def languages(
    spark: SparkSession, data_dir: str, *, texts_per_language: int = 1000
) -> DataFrame:
    """Identify the language of every web page and every document.

    Each row has either a ``doc_id`` or a ``page_id``. The text model is trained on a sample of documents with ``lang``
    as the label, so ``lang`` isn't used as a feature. A document's source is used as its host.
    """
    documents = read_table(spark, data_dir, "documents")
    null_id = lit(None).cast("long")
    model = fit_language_model(documents, texts_per_language=texts_per_language)
    page_features = extract_language_features(read_table(spark, data_dir, "pages"))
    page_features = page_features.withColumn(
        "id", struct(null_id.alias("doc_id"), col("id").alias("page_id"))
    )
    document_id = struct("doc_id", null_id.alias("page_id")).alias("id")
    document_features = repartition_if_small(documents).select(
        document_id, "text", col("source").alias("host")
    )
    predictions = identify_languages(
        page_features.unionByName(document_features, allowMissingColumns=True), model
    )
    return predictions.select("id.*", "language", "confidence", "text_language")


def paragraph_fingerprints(
    spark: SparkSession, data_dir: str, *, lanes: int = 64
) -> DataFrame:
    """Compute a fingerprint of each document's paragraphs that is independent of their order."""
    texts = select_ids_and_texts(read_table(spark, data_dir, "documents"))
    return texts.select(
        "doc_id", to_hex(MultisetHash(lanes).of("text")).alias("fingerprint")
    )


def benchmark_contamination(
    spark: SparkSession, data_dir: str, *, window_words: int = 10
) -> DataFrame:
    """Report how many of each document's words overlap the benchmark, and how many benchmark items they match."""
    documents, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(documents, benchmark, window_words=window_words).select(
        "doc_id",
        "n_words",
        _array_size("hit_words").alias("n_hit"),
        _array_size("item_ids").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )


def _array_size(values: Column | str) -> Column:
    return size(values).cast("long")


def _join_labels(labels: Column) -> Column:
    return array_join(sort_array(array_distinct(labels)), ",")


JOB_GROUPS = {
    "Scans": [languages, license_labels, secret_spans, benchmark_contamination],
    "Duplicates": [near_duplicates, repeated_passages, paragraph_fingerprints],
    "Training data": [sentence_token_counts, source_mix, token_files],
}
