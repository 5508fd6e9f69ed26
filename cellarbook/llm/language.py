"""Bayesian language identification that combines a text's content, declared language and host.

    posterior ~ P(text | language) * P(declared | language) * P(language | host)

The host prior is estimated from the corpus itself. Each row casts a soft vote from its own evidence, and votes are
summed by host, domain, suffix and corpus. Each level is smoothed toward its parent, and a country-code TLD also boosts
that country's languages. To avoid double counting, each level excludes the votes of the child being smoothed, and each
row's prior excludes its own vote. The text likelihood dominates for long texts, the prior for short or mixed ones.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    coalesce,
    col,
    greatest,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    struct,
    substring_index,
    transform,
    when,
    zip_with,
)

from cellarbook.llm.batches import map_texts, broadcast_with_code
from cellarbook.llm.documents import document_key, unique_column_name
from cellarbook.llm.language_model import UNDETERMINED, LanguageModel, language_code
from cellarbook.operators.joins import lookup
from cellarbook.operators.sizing import (
    broadcast_if_small,
    set_default_arrow_batch_size,
    repartition_if_small,
)
from cellarbook.sources.scratch import stage

# The country-code TLDs associated with each language.
COUNTRY_TLDS = {
    "de": ["de", "at", "ch"],
    "en": ["uk", "us", "au", "nz", "ie", "ca"],
    "es": ["es", "mx", "ar", "cl", "pe"],
    "fr": ["fr", "be", "ch", "ca"],
    "it": ["it", "ch"],
    "ja": ["jp"],
    "nl": ["nl", "be"],
    "pl": ["pl"],
    "pt": ["pt", "br"],
    "ru": ["ru"],
    "zh": ["cn", "tw"],
}
# Likelihood ratio of such a TLD for a text in an associated language versus any other language.
COUNTRY_TLD_ODDS = 10.0

_LEVELS = ("suffix", "domain", "host")
_TWO_PART_SUFFIX = r"\.(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}$"
_BOILERPLATE_PATTERN = r"(?is)<(?:!--.*?(?:-->|\z)|(script|style|nav|footer)\b.*?(?:</\1\s*>|\z)|[a-z/!?][^<>]*+>?)|&#?\w++;"
_DECLARED_LANG_PATTERN = r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([a-z]+)"""


def extract_language_features(pages: DataFrame) -> DataFrame:
    """Convert pages (``page_id``, ``url``, ``html``) to ``identify_languages`` input, stripping HTML boilerplate."""
    return repartition_if_small(pages).select(
        col("page_id").alias("id"),
        regexp_replace("html", _BOILERPLATE_PATTERN, " ").alias("text"),
        regexp_extract("html", _DECLARED_LANG_PATTERN, 1).alias("declared"),
        regexp_extract("url", r"^(?:\w+:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1).alias("host"),
    )


def identify_languages(
    df: DataFrame,
    model: LanguageModel,
    *,
    min_confidence: float = 0.6,
    declared_odds: float = 20.0,
    smoothing: float = 8.0,
) -> DataFrame:
    """Return each row's ``id``, ``language``, posterior ``confidence`` and text-only prediction ``text_language``.

    ``df`` must have an ``id`` of any type, ``text``, a ``declared`` language tag and a ``host``, which may also be a
    plain source name. The odds of the declared language are multiplied by ``declared_odds``. Each level's prior counts
    as ``smoothing`` votes in the level below.

    The language is ``und`` if the text is null, has no words, matches none of the model's languages, or scores below
    ``min_confidence``. Ties are broken alphabetically. Long texts are never truncated. Null or unknown language tags
    are ignored, and rows without a host are grouped as one host. Every row votes and is returned, even if its ID is
    null or duplicated. Other columns are ignored, and empty input produces empty output.
    """
    if declared_odds <= 0 or smoothing <= 0:
        raise ValueError("declared_odds and smoothing must be above 0")
    classes = [*model.languages, UNDETERMINED]
    set_default_arrow_batch_size(df.sparkSession)
    model_bc = broadcast_with_code(df.sparkSession, model)
    scores = map_texts(
        "text",
        lambda texts: model_bc.value.weigh(texts),
        "has_words BOOLEAN, likelihoods ARRAY<DOUBLE>",
    )
    host = lower(coalesce("host", lit("")))
    scored = df.select("id", host, language_code("declared"), scores).toDF(
        "id", "host", "declared", "text"
    )
    tag_odds = array(
        *(
            when(col("declared") == lang, declared_odds).otherwise(1.0)
            for lang in classes
        )
    )
    evidence = stage(
        scored.select(
            "id",
            "host",
            when(
                col("text.has_words"),
                _most_likely_class(col("text.likelihoods"), classes),
            ).alias("text_language"),
            when(
                col("text.has_words"), _posterior(col("text.likelihoods"), tag_odds)
            ).alias("vote"),
        )
    )

    with_priors = lookup(
        evidence,
        _compute_host_priors(evidence, classes, smoothing),
        ["host"],
        spread_by=["id"],
        how="left",
    )
    prior = _smooth_votes(col("host_votes"), col("vote"), col("prior"), smoothing)
    posteriors = with_priors.select(
        "id", "text_language", _posterior(col("vote"), prior).alias("posterior")
    )
    confidence = F.round(coalesce(array_max("posterior"), lit(0.0)), 6)
    language = when(
        confidence >= min_confidence, _most_likely_class(col("posterior"), classes)
    )
    predictions = posteriors.select(
        "id",
        language.alias("language"),
        confidence.alias("confidence"),
        "text_language",
    )
    return predictions.fillna(UNDETERMINED, ["language", "text_language"])


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    *,
    min_confidence: float = 0.6,
) -> DataFrame:
    """Keep documents in ``languages`` (default: all model languages) and set ``lang`` to the predicted language.

    The input ``lang`` is used as the declared language and ``source`` as the host. All columns are preserved, and
    duplicate rows are kept or dropped together. Only predictions that drop or relabel a document are joined back.
    """
    allowed_languages = list(model.languages if languages is None else languages)
    join_key = struct(
        document_key().alias("key"),
        col("lang").alias("lang"),
        col("source").alias("source"),
    )
    features = (
        repartition_if_small(documents)
        .select(join_key, "text", "lang", "source")
        .toDF("id", "text", "declared", "host")
    )
    predictions = identify_languages(features, model, min_confidence=min_confidence)
    language = col("language")
    temp_col = unique_column_name(documents, "change")
    changed = predictions.filter(
        ~language.isin(allowed_languages) | ~language.eqNullSafe(col("id.lang"))
    )
    changes = stage(
        changed.groupBy("id")
        .agg(F.min(language).alias("language"))
        .select(struct("*").alias(temp_col))
    )
    change = col(temp_col)
    joined = documents.join(
        broadcast_if_small(changes), join_key == change["id"], "left"
    )
    relabelled = joined.withColumn("lang", coalesce(change["language"], "lang")).drop(
        temp_col
    )
    return relabelled.filter(col("lang").isin(allowed_languages))


def _compute_host_priors(
    evidence: DataFrame, classes: Sequence[str], smoothing: float
) -> DataFrame:
    """Return each host's vote totals and its ``prior``, estimated from the rest of its domain, suffix and corpus."""

    def sum_votes(votes_col: str) -> Column:
        return array(*(F.sum(col(votes_col)[i]) for i in range(len(classes))))

    def extract_host_suffix(extra_labels: int) -> Column:
        shorter, longer = (
            substring_index("host", ".", -count - extra_labels) for count in (1, 2)
        )
        return when(col("host").rlike(_TWO_PART_SUFFIX), longer).otherwise(shorter)

    host_votes = (
        evidence.dropna(subset="vote")
        .groupBy("host")
        .agg(sum_votes("vote").alias("host_votes"))
    )
    hosts = stage(
        host_votes.withColumns(
            {"suffix": extract_host_suffix(0), "domain": extract_host_suffix(1)}
        )
    )
    corpus_votes = [
        votes or 0.0 for votes in hosts.agg(sum_votes("host_votes")).first()[0]
    ]
    hierarchy = hosts
    for level in _LEVELS[:-1]:
        level_votes = stage(
            hosts.groupBy(level).agg(sum_votes("host_votes").alias(f"{level}_votes"))
        )
        hierarchy = stage(lookup(hierarchy, level_votes, [level], spread_by=["host"]))

    tld = substring_index("host", ".", -1)
    tld_odds = (
        when(tld.isin(COUNTRY_TLDS.get(lang, [])), COUNTRY_TLD_ODDS).otherwise(1.0)
        for lang in classes
    )
    uniform = lit([1 / len(classes)] * len(classes))
    prior = _posterior(
        _smooth_votes(lit(corpus_votes), col("suffix_votes"), uniform, smoothing),
        array(*tld_odds),
    )
    for level, child_level in zip(_LEVELS, _LEVELS[1:]):
        prior = _smooth_votes(
            col(f"{level}_votes"), col(f"{child_level}_votes"), prior, smoothing
        )
    return stage(hierarchy.select("host", "host_votes", prior.alias("prior")))


def _smooth_votes(
    votes: Column, excluded_votes: Column, prior: Column, prior_weight: float
) -> Column:
    """Return the Dirichlet posterior mean given ``votes`` minus ``excluded_votes``."""
    remaining_votes = zip_with(
        votes,
        excluded_votes,
        lambda total, excluded: greatest(total - excluded, lit(0.0)),
    )
    return _combine_and_normalize(
        remaining_votes,
        prior,
        lambda count, prior_prob: count + prior_weight * prior_prob,
    )


def _posterior(prior: Column, likelihoods: Column) -> Column:
    return _combine_and_normalize(
        prior, likelihoods, lambda prior_prob, likelihood: prior_prob * likelihood
    )


def _combine_and_normalize(
    left: Column, right: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Combine two arrays element-wise and normalize the result to sum to 1."""

    def normalize(weights: Column) -> Column:
        return aggregate(
            weights,
            lit(0.0),
            lambda acc, x: acc + x,
            lambda total: transform(weights, lambda w: w / total),
        )

    # Bind the weights to a lambda argument so they are evaluated once despite being referenced twice.
    return transform(array(zip_with(left, right, combine)), normalize)[0]


def _most_likely_class(weights: Column, classes: Sequence[str]) -> Column:
    return lit(list(classes))[array_position(weights, array_max(weights)) - 1]
