"""Product details kept current from streamed page fetches.

Each batch reads its product pages and appends what they hold, with the time
of the fetch; the details of a URL are those of its latest fetch, whatever the
order of arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import extract
from marquee.session import run_dir
from marquee.sources.landed import latest_fetches, parsed_fetches
from marquee.streaming.common import run_until_drained, table_stream


def stream_product_details(spark: SparkSession, stream: DataFrame, out: str) -> DataFrame:
    """Run the page stream into the fetches stored below ``out``; the details of each URL."""
    fetches = f"{out}/fetches"

    def handle(batch: DataFrame, _: int) -> None:
        found = parsed_fetches(batch, "product", extract.product_fields)
        found.write.mode("append").parquet(fetches)

    run_until_drained(stream, handle, f"{out}/checkpoint", "product_pages")
    return extract.product_columns(latest_fetches(spark.read.parquet(fetches)))


def product_page_stream(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Stream the page table and return the product details kept current from it.

    With ``state``, a folder kept between runs, only pages that arrived since
    the last run are read.
    """
    out = state or run_dir(spark, "product_stream")
    return stream_product_details(spark, table_stream(spark, root, "web_pages"), out)
