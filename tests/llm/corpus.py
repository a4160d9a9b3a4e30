"""Small test corpora. All texts, including the edge cases, are synthetic."""

from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "key",
    "salt",
    "parts",
    "site",
    "keys",
    "range",
    "run",
    "draw",
    "identity",
    "first",
    "carried_text",
    "a.b",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  words",
    "It's 12,345.6 o'clock\n\n  and\tlate   ",
    "no\u00a0 break\u2003  and \u3000 wide\u0085  spaces \u00a0x",
    "\u00c9T\u00c9 e\u0301t\u00e9 \u0301mark \u03a3\u039f\u03a6\u039f\u03a3 \u0130stanbul",
    "\u4e2d\u6587\u6ca1\u6709\u7a7a\u683c \u65e5\u672c\u8a9e  \U0001f600 \U0001f600\U0001f600",
    "before  <|endoftext|>  after <|startoftext|>",
    "nul\x00 byte \x1c\x1f  separators",
    "a" * 3000,
]


def generate_text(seed: int, num_words: int) -> str:
    rng = Random(seed)
    syllables = [
        "ka",
        "lo",
        "mi",
        "ne",
        "ru",
        "sta",
        "ti",
        "vo",
        "en",
        "ar",
        "is",
        "the",
        "qu",
        "ol",
    ]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return " ".join(word + rng.choices(["", ",", "."], [12, 1, 1])[0] for word in words)


def make_edge_case_rows(num_regular: int = 30) -> list[tuple]:
    """Build rows with edge-case texts, a very long text, duplicate texts, rows and IDs, and null IDs and sources."""
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(-1, 30_000),
        *(generate_text(seed, 5 + seed * 37 % 400) for seed in range(num_regular)),
    ]
    rows = [
        (3 * i - 7, text, ["hot", "hot", "b", "", None][i % 5])
        for i, text in enumerate(texts)
    ]
    return [
        *rows,
        rows[-1],
        (1000, texts[-2], "b"),
        (1000, "same id", "b"),
        (None, "no id", "hot"),
        (None, None, None),
    ]


def documents(
    spark: SparkSession, rows: list[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame and append the ``CONFLICTING_COLUMNS``, each holding its own name."""
    return (
        create_df(spark, rows, DOCUMENTS_SCHEMA)
        .repartition(num_partitions)
        .withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})
    )


def preserves_extra_columns(rows: list) -> bool:
    return all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
