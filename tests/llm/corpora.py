"""Small test corpora. All texts and credentials are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

SYLLABLES = {
    "de": "sch ein ung keit ver ber ü ä pf lich".split(),
    "en": "th ing er tion wh ly ed sh ou nd".split(),
    "fr": "eau é oi que ment è aux ç elle ier".split(),
}
# Column names that the operators use internally.
CLASHING_COLUMNS = """
    key row start size target taken fingerprint component_id bucket token labels score spans n_words n_tokens found cut
    copy change language id host ring turn visitor range next_text own edited scan counts first stop findings
""".split()

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": "int64",
            "text": "string",
            "lang": "string",
            "source": "string",
            "n_chars": "int64",
        }
        | dict.fromkeys(CLASHING_COLUMNS, "string")
    ),
    "benchmark": pa.schema({"item_id": "int64", "text": "string", "doc_id": "string"}),
    "pages": pa.schema(
        {"page_id": "int64", "url": "string", "html": "string", "text": "int64"}
    ),
}


def generate_text(seed: object, num_words: int, language: str = "en") -> str:
    rng = random.Random(repr(seed))
    words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    ).strip()


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    table = pa.Table.from_pylist(
        [{"doc_id": n, "text": text} for n, text in enumerate(texts)],
        SCHEMAS["documents"],
    )
    return spark.createDataFrame(table.select(["doc_id", "text"]))


def write_tables(folder: Path, **tables: list[dict]) -> str:
    for name, schema in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            folder / f"{name}.parquet",
        )
    return str(folder)


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Build tables covering nulls, empty and very long texts, duplicate texts, IDs and rows, and column collisions."""
    items = [
        generate_text(("item", n), num_words)
        for n, num_words in enumerate([30, 10, 9, 25])
    ]
    passage = generate_text("passage", 80)
    long_text = generate_text("long", 160_000)
    texts = [
        *(
            None,
            "",
            " \t\n",
            "7",
            "!!!",
            "\0",
            "ab" * 300,
            "é" * 150,
            "🙂 x\u00a0y\u2028z \r\n\r\nend",
        ),
        "ΟΔΟΣ İstanbul <|endoftext|> it's e\u0301 \u0301e 12,345.6  two  spaces \n\n x",
        *(
            long_text,
            long_text[:3000],
            long_text[:3000],
            long_text[:3000] + " tail",
            long_text[:3000].upper(),
        ),
        *(
            f"{generate_text(('before', n), 20)} {passage} {generate_text(('after', n), 20)}"
            for n in range(4)
        ),
        *(
            f"{generate_text(('quote', n), 40)} {item.upper()} {generate_text(n, 5)}"
            for n, item in enumerate(items)
        ),
        f"{items[0][:90]} between {items[3]} {items[3]}",
        f"{generate_text('cc', 30)}\nLicensed under CC BY-NC 4.0.\nALL RIGHTS\nreserved, cc. by cc by",
        f"Under the GNU General Public License.\n{generate_text('gpl', 30)} general public",
        f'{generate_text("secret", 30)} é🙂 Password=hunter22 token = "{"0a" * 20}" AKIA{"B7" * 8} AKIASHORT',
        f"{generate_text('no secret', 30)} token=token: abcdefg",
        *(generate_text(("plain", n), 10 + 7 * n) for n in range(30)),
    ]
    sources = ["a", "a", "a", "B", "é", None, "", "🙂", "\uffff"]
    rows = [
        (3 * n - 10, text, "en", sources[n % len(sources)])
        for n, text in enumerate(texts)
    ]
    rows += [
        (1000 + n, generate_text(n, 60, language), language, "a")
        for n, language in enumerate(["de", "fr"] * 8)
    ]
    rows += [
        (2**62 + 1, generate_text("large", 50), None, "a"),
        (2**62 + 2, generate_text("larger", 50, "de"), "en", "only"),
    ]
    rows += [(None, generate_text(("nameless", n), 50), "en", "B") for n in range(2)]
    rows += [(500, generate_text(("shared", n), 50), "en", "B") for n in range(2)] + [
        (501, generate_text("twice", 60), "en", "a")
    ] * 3
    documents = [
        dict(
            zip(
                SCHEMAS["documents"].names,
                (*row, len(row[1]) if row[1] and n % 7 else None, *CLASHING_COLUMNS),
            )
        )
        for n, row in enumerate(rows)
    ]
    benchmark = [
        *zip([9, 10, 200, 9], items),
        (11, items[1]),
        (None, generate_text("quote", 3, "fr")),
        (12, None),
        (13, "?"),
    ]
    pages = [
        (1, None, None),
        (None, "", ""),
        *[(2, "https://a.test/", f"<html lang=de><p>{generate_text(1, 40, 'de')}")] * 2,
    ]
    return {
        "documents": documents,
        "benchmark": [
            {"item_id": item_id, "text": text} for item_id, text in benchmark
        ],
        "pages": [dict(zip(SCHEMAS["pages"].names, page)) for page in pages],
    }
