"""Explode API pages into items and add lineage metadata."""

import uuid
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    left,
    length,
    lit,
    md5,
    posexplode,
    regexp_replace,
    rtrim,
    struct,
    substr,
    to_json,
    when,
)

from tierline.functions import json_text
from tierline.functions.reuse import evaluate_once
from tierline.schema import ENDPOINT_COLUMN


def explode_page_items(pages_df: DataFrame) -> DataFrame:
    """Explode `body` into one row per item, with a zero-based `item_no` and `item` as JSON.

    A body that is not a JSON object with an `items` array produces no rows. A non-object element
    produces a null `item`.
    """
    items = json_text.extract_array_objects(F.col("body"), "items")
    return pages_df.select("*", posexplode(items).alias("item_no", "item")).drop("body")


@dataclass(frozen=True)
class Lineage:
    """The ID and timestamp of one extraction, fixed up front so retried tasks write the same values."""

    extraction_id: str = field(default_factory=lambda: str(uuid.uuid4()))
    extracted_at: datetime = field(default_factory=lambda: datetime.now(timezone.utc))

    def columns(self) -> dict[str, Column]:
        """Return the lineage column expressions. The input must have `base_url` and `dt` columns."""
        request_key = concat_ws(
            "|", lit(self.extraction_id), F.col("dt").cast("string"), "base_url"
        )
        request_id = regexp_replace(
            md5(request_key), "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
        )
        return {
            "_extract_ts": lit(self.extracted_at.astimezone(timezone.utc).isoformat()),
            "_request_id": request_id,
            "_source": concat(rtrim("base_url", lit("/")), lit("/events")),
            ENDPOINT_COLUMN: F.col("base_url"),
        }


def explode_items_with_lineage(pages_df: DataFrame, lineage: Lineage) -> DataFrame:
    """Like `explode_page_items`, but return each item as a JSON `line` with lineage fields added or overwritten.

    All other fields are preserved, including unknown ones. A non-object element yields only the lineage fields.
    """
    lineage_columns = lineage.columns()
    lineage_json = F.col("_stamp")
    item = F.col("item")
    payload = F.col("_own")
    without_lineage = when(
        item.contains('"_'), json_text.drop_json_fields(item, list(lineage_columns))
    )
    merged_json = concat(
        left(payload, length(payload) - 1), lit(","), substr(lineage_json, lit(2))
    )
    enriched_df = pages_df.withColumn(
        "_stamp",
        to_json(struct(*(col.alias(name) for name, col in lineage_columns.items()))),
    )
    return (
        explode_page_items(enriched_df)
        .withColumn("_own", coalesce(without_lineage, item))
        .withColumn(
            "line",
            evaluate_once(when(payload != "{}", merged_json).otherwise(lineage_json)),
        )
        .drop("_stamp", "item", "_own")
    )
