"""The form service's raw JSON pages, landed as typed rows.

A page is a JSON document {"items": [response, ...]}.  Pages are cut into
responses before a response is parsed, so that one damaged response costs neither
its page nor its neighbours: it goes to a table of its own, as it came and with
the reason, and the others land as typed rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from launchlens.plans.forms import flatten_responses
from launchlens.sources.schemas import FORM_RESPONSES

BROKEN = "_unreadable"
LANDED = "token string, form_id string, submitted_at timestamp, landed_at timestamp, qualified string, bmi double, " \
         "legal_age boolean, pregnancy_breastfeeding boolean, contra_labels array<string>"
DAMAGED = "token string, form_id string, reason string, raw string"


@dataclass
class FormPages:
    """`responses`: typed rows, one per token.  `damaged`: token, form_id, reason and the raw text.  `counts`: one row."""

    responses: DataFrame
    damaged: DataFrame
    counts: DataFrame


def read_pages(spark: SparkSession, folder: str, one_per_file: bool = False) -> DataFrame:
    """(items, raw): the raw JSON of each page's responses; `items` is null where a page is no such document.

    Files hold one page per line, or one page each with `one_per_file`.
    """
    text = spark.read.text(folder, wholetext=one_per_file).where(F.trim("value") != "")
    # An item asked for as a string comes as its JSON text, whatever is in it.
    page = F.from_json("value", "items array<string>")
    return text.select(page["items"].alias("items"), F.col("value").alias("raw"))


def parsed_items(pages: DataFrame) -> DataFrame:
    """One row per response: `raw`, its fields as far as they can be read, and `reason`, null where all can."""
    schema = StructType([*FORM_RESPONSES.fields, StructField(BROKEN, StringType())])
    items = pages.where("items is not null").select(F.explode("items").alias("raw"))
    found = items.withColumn("found", F.from_json("raw", schema, {"columnNameOfCorruptRecord": BROKEN}))

    def unread(field: str) -> Column:
        given = F.get_json_object("raw", f"$.{field}").isNotNull()
        return F.when(given & F.col("found")[field].isNull(), F.lit(field))

    fields = F.concat_ws(", ", *[unread(f) for f in FORM_RESPONSES.names])
    reason = F.when(F.col("found")[BROKEN].isNotNull() | F.col("found").isNull(), F.concat(F.lit("cannot read "), F.when(
        fields == "", "a value inside").otherwise(fields))).when(F.col("found.token").isNull(), "has no token")
    text = lambda field: F.coalesce(F.col("found")[field], F.get_json_object("raw", f"$.{field}")).alias(field)
    rest = [F.col("found")[f].alias(f) for f in FORM_RESPONSES.names if f not in ("token", "form_id")]
    return found.select(text("token"), text("form_id"), *rest, "raw", reason.alias("reason"))


def load_form_pages(spark: SparkSession, pages: str, target: str, one_per_file: bool = False) -> FormPages:
    """Land the pages in folder `pages` as tables `responses`, `damaged` and `counts` under `target`, which must be new.

    Absent fields are null.  Repeated responses land once; one that is damaged in
    one page but whole in another is whole.  Pages that are no such document go to
    `damaged` without a token.  `counts` has pages, damaged_pages, and the responses
    that were read and set aside, repeats included.
    """
    found = read_pages(spark, pages, one_per_file)
    parsed = parsed_items(found)
    flatten_responses(parsed.where("reason is null")).select(
        *StructType.fromDDL(LANDED).names).write.parquet(f"{target}/responses")
    responses = spark.read.schema(LANDED).parquet(f"{target}/responses")

    broken_pages = found.where("items is null").select(
        F.lit(None).cast("string").alias("token"), F.lit(None).cast("string").alias("form_id"), F.lit("page has no items").alias("reason"), "raw")
    names = StructType.fromDDL(DAMAGED).names
    parsed.where("reason is not null").select(*names).unionByName(broken_pages).write.parquet(f"{target}/damaged")
    damaged = spark.read.schema(DAMAGED).parquet(f"{target}/damaged")

    found.agg(F.count(F.lit(1)).alias("pages"), F.count_if(F.col("items").isNull()).alias("damaged_pages"),
              F.coalesce(F.sum(F.size("items")), F.lit(0)).alias("items")).write.parquet(f"{target}/counts")
    counts = spark.read.schema("pages long, damaged_pages long, items long").parquet(f"{target}/counts")
    set_aside = damaged.where("reason <> 'page has no items'").agg(F.count(F.lit(1)).alias("damaged_responses"))
    both = counts.unionByName(set_aside, allowMissingColumns=True).agg(*[F.max(c).alias(c) for c in ("pages", "damaged_pages", "items", "damaged_responses")])
    return FormPages(responses, damaged, both.select(
        "pages", "damaged_pages", (F.col("items") - F.col("damaged_responses")).alias("good_responses"), "damaged_responses"))


def all_tokens(pages: FormPages) -> DataFrame:
    """One row per token: its typed columns, and whether it could only be found damaged, when all but form_id are null."""
    lost = pages.damaged.where("token is not null").groupBy("token").agg(F.min("form_id").alias("form_id"))
    lost = lost.join(pages.responses, "token", "left_anti").withColumn("damaged", F.lit(True))
    every = pages.responses.withColumn("damaged", F.lit(False)).unionByName(lost, allowMissingColumns=True)
    return every.select("token", "form_id", "damaged", *[c for c in pages.responses.columns if c not in ("token", "form_id")])
