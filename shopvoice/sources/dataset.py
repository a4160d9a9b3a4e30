"""Read a directory of input tables, each a Parquet file or directory named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

from shopvoice import schemas
from shopvoice.functions.lexicon import Lexicon
from shopvoice.sources.files import Location
from shopvoice.sources.parquet import Files, for_text_work, read_parquet

MAX_LOOKUP_ROWS = 100_000

_SCHEMAS = {
    schemas.BRONZE_ORDERS: schemas.ORDERS,
    schemas.BRONZE_REVIEWS: schemas.REVIEWS,
    "order_feed": schemas.FEED_LINES,
    "review_feed": schemas.FEED_LINES,
    "order_changes": schemas.ORDER_CHANGES,
    "review_changes": schemas.REVIEW_CHANGES,
    "review_labels": schemas.REVIEW_LABELS,
    "outreach_log": schemas.SENT_EMAILS,
    "documents": schemas.DOCUMENTS,
    "product_list": schemas.PRODUCT_LIST,
    "review_templates": schemas.REVIEW_TEMPLATES,
    "sentiment_words": schemas.SENTIMENT_WORDS,
    "category_cues": schemas.CATEGORY_KEYWORDS,
}


class Dataset:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._folder = Location(spark, str(folder))

    def path(self, table: str) -> str:
        return (self._folder / f"{table}.parquet").path

    def schema(self, table: str) -> StructType:
        return _SCHEMAS[table]

    def files(self, table: str) -> Files:
        """Return a reference to the table's files, which a namespace can register without copying them."""
        return Files(
            Location(self.spark, self.path(table)).absolute().path, self.schema(table)
        )

    def read(self, table: str) -> DataFrame:
        """Read a known table using its declared schema."""
        return read_parquet(self.spark, self.path(table), self.schema(table))

    def read_as_found(self, table: str) -> DataFrame:
        """Read any table, inferring the schema from its files."""
        return read_parquet(self.spark, self.path(table))

    def orders(self) -> DataFrame:
        return self.read(schemas.BRONZE_ORDERS)

    def reviews(self) -> DataFrame:
        return for_text_work(self.read(schemas.BRONZE_REVIEWS))

    def review_labels(self) -> DataFrame:
        return for_text_work(self.read("review_labels"))

    def lexicon(self, *, words: bool = True, cues: bool = True) -> Lexicon:
        """Load the sentiment words and category keywords. A table whose flag is false does not need to exist."""
        return Lexicon.from_rows(
            self._lookup("sentiment_words") if words else (),
            self._lookup("category_cues") if cues else (),
        )

    def products(self) -> list[str]:
        return [row.product for row in self._lookup("product_list")]

    def review_templates(self) -> list[str]:
        return [row.template_text for row in self._lookup("review_templates")]

    def _lookup(self, table: str) -> list[Row]:
        """Collect and sort a manually maintained lookup table. Its size is limited because it is embedded in query plans."""
        rows = self.read(table).take(MAX_LOOKUP_ROWS + 1)
        if len(rows) > MAX_LOOKUP_ROWS:
            raise ValueError(
                f"{table} has more than {MAX_LOOKUP_ROWS} rows, too many for a lookup list"
            )
        return sorted(rows)
