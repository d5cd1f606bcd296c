"""Small test corpora. All texts, pages and labels are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df, write_parquet

DOCS_SCHEMA = "doc_id BIGINT, text STRING"
PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"
ITEMS_SCHEMA = "item_id BIGINT, text STRING"
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """a content count digest grade host id kept key label path pieces place row score seed size slot
    stack start text_sha256 tokens words row.text""".split()


def generate_text(chance: random.Random, num_words: int, vocabulary: int = 5000) -> str:
    return " ".join(f"w{int(vocabulary ** chance.random())}" for _ in range(num_words))


def edited(chance: random.Random, text: str, edits: int) -> str:
    """Return the text with `edits` randomly chosen words replaced."""
    words = text.split()
    for position in chance.sample(range(len(words)), edits):
        words[position] = f"edit{chance.randrange(20)}"
    return " ".join(words)


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOCS_SCHEMA
) -> DataFrame:
    """Create a DataFrame with extra columns whose names collide with the operators' internal columns."""
    return create_df(spark, rows, schema).withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra"))
    )


def write_edge_case_corpus(corpus_dir: Path) -> None:
    rng = random.Random(7)
    originals = [generate_text(rng, rng.randrange(60, 200)) for _ in range(60)]
    items = [generate_text(rng, 30) for _ in range(3)]
    low_quality = [
        " ".join(f"{word.upper()}!!" for word in generate_text(rng, 80).split())
        for _ in range(25)
    ]
    texts = [
        *originals,
        *low_quality,
        None,
        "",
        " \t\n",
        "One",
        "oNE",
        "É ü",
        "é ü",
        "a\u00a0b",
        "x" * 70_000,
    ]
    texts += [
        f" {originals[0]}\n",
        originals[1],
        edited(rng, originals[2], 1),
        generate_text(rng, 30_000),
    ]
    texts.append(f"{generate_text(rng, 90)} {items[0]} {generate_text(rng, 90)}")
    sources = ["a", "a", "B", "é", None]
    documents = [
        (n, text, None, rng.choice(sources), None, "extra")
        for n, text in enumerate(texts)
    ]

    urls = [
        None,
        "",
        "plain",
        "http://WWW.Example.COM/en/x?y",
        "x://com",
        "a://.net/es/#",
        "://net/fr/é",
    ]
    urls += [
        "https://example.com/en",
        "https://notexample.com/en/",
        "http://a.com:80/",
        "?u=ftp://b.com/c",
    ]
    bodies = [
        None,
        "",
        "<p>short</p>",
        "<p>short</p>",
        *[f"<article><p>{originals[0]} é</article>"] * 7,
    ]
    labels = [
        (n, int(n < len(originals)), 0)
        for n in range(len(originals) + len(low_quality))
    ]
    _write(
        corpus_dir,
        documents,
        [
            (n, url, html, "extra")
            for n, (url, html) in enumerate(zip(urls, bodies, strict=True))
        ],
        [*labels, (900, 1, 0), (85, None, 0), (86, 1, None)],
        [*enumerate(items), (3, None), (None, "too short")],
    )


def write_empty_corpus(corpus_dir: Path) -> None:
    _write(corpus_dir, [], [], [], [])


def _write(
    corpus_dir: Path, documents: list, pages: list, labels: list, benchmark: list
) -> None:
    metadata_schema = "lang STRING, source STRING, n_chars BIGINT, size STRING"
    write_parquet(
        corpus_dir / "documents.parquet", documents, f"{DOCS_SCHEMA}, {metadata_schema}"
    )
    write_parquet(corpus_dir / "pages.parquet", pages, f"{PAGES_SCHEMA}, host STRING")
    write_parquet(
        corpus_dir / "labels.parquet", labels, "doc_id BIGINT, quality INT, toxic INT"
    )
    write_parquet(corpus_dir / "benchmark.parquet", benchmark, ITEMS_SCHEMA)
