"""Reading transaction export files, which hold one JSON or XML record per line."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from featureloom.functions import payload
from featureloom.schemas import DOUBLE, EXPORT_RECORDS, TIME, TRANSACTIONS
from featureloom.sources.workspace import materialize

_FIELDS = [field for field in TRANSACTIONS if field.name != "metadata"]

# Required string format for each type. Spark's casts alone are too permissive.
_TYPE_PATTERNS: dict[DataType, str] = {
    DOUBLE: r"\A-?[0-9]+(\.[0-9]+)?\z",
    TIME: r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z",
}

_XML_SCHEMA = f"""
    transaction array<struct<
        {", ".join(f"{field.name}: string" for field in _FIELDS)},
        metadata: struct<
            promo: string,
            items: struct<item: array<struct<sku: string, qty: string>>>
        >
    >>,
    end_mark string,
    corrupt_text string
"""
_XML_DECLARATION = r"\A<\?xml\s[^>]*\?>"
_XML_PADDING = r"(?>\s+|<!--.*?-->|<\?.*?\?>)*"
_XML_RECORD = rf"(?s)\A{_XML_PADDING}<transaction((\s[^<>]*)?/>|[\s>].*</transaction\s*>){_XML_PADDING}\z"
_XML_CDATA_OR_CAPITALIZED_TAG = (
    r"(?s)(<!\[CDATA\[.*?]]>)|(</?)([a-z_]*+[A-Z][A-Za-z_]*+)(?=[\s/>])"
)


def read_export_folder(spark: SparkSession, folder: str, file_format: str) -> DataFrame:
    """Read the ``*.json`` or ``*.xml`` files under a folder as lines, numbered within each file.

    Large files are read in several splits. A first pass counts the lines in each split, so line
    numbers can be assigned without shuffling the lines.
    """
    lines = spark.read.text(
        folder, pathGlobFilter=f"*.{file_format}", recursiveFileLookup=True
    ).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("serial"),
        F.col("value").alias("body"),
    )
    file_window = Window.partitionBy("file_name").orderBy("split")
    offsets = (
        lines.groupBy("file_name", "split")
        .agg(F.count("*").alias("lines"), F.max("serial").alias("last_serial"))
        .withColumn("shift", F.sum("lines").over(file_window) - F.col("last_serial"))
    )
    record_cols = {
        "record_id": F.col("serial") + F.col("shift"),
        "file_format": F.lit(file_format),
    }
    records = lines.join(materialize(offsets), ["file_name", "split"]).withColumns(
        record_cols
    )
    return records.select(*EXPORT_RECORDS.names)


def parse_records(records: DataFrame, file_format: str) -> DataFrame:
    """Parse the records of one format into the declared transaction columns and a ``reason``.

    ``reason`` says why a record failed to parse, in which case its transaction columns are null.
    ``metadata`` is a JSON string for both formats.
    """
    parsers: dict[str, Callable[[DataFrame], DataFrame]] = {
        "json": _extract_json_fields,
        "xml": _extract_xml_fields,
    }
    if file_format not in parsers:
        raise ValueError(f"exports are json or xml, not {file_format!r}")
    extracted_df = parsers[file_format](
        records.filter(F.col("file_format") == file_format)
    )

    columns = {name: F.col(name) for name in TRANSACTIONS.names}
    reason = F.when(F.isnull("body"), "missing_body").when(
        ~F.col("readable"), "malformed_record"
    )
    for field in _FIELDS:
        if pattern := _TYPE_PATTERNS.get(field.dataType):
            text = F.col(field.name)
            columns[field.name] = value = F.when(
                text.rlike(pattern), text.try_cast(field.dataType)
            )
            reason = reason.when(
                text.isNotNull() & value.isNull(), f"invalid_{field.name}"
            )
    return extracted_df.withColumn("reason", reason).select(
        *EXPORT_RECORDS.names,
        "reason",
        *(
            F.when(F.isnull("reason"), value).alias(name)
            for name, value in columns.items()
        ),
    )


def _extract_json_fields(records: DataFrame) -> DataFrame:
    """Extract transaction fields as strings and flag whether the body is a single JSON object."""
    metadata = F.nullif(
        F.to_json(payload.extract_variant("record", "$.metadata")), F.lit("null")
    )
    # Variants parse scientific notation as a double, which loses the original text.
    is_double = (
        F.schema_of_variant(payload.extract_variant("record", "$.amount")) == "DOUBLE"
    )
    amount = F.when(is_double, payload.extract_raw_text("body", "$.amount"))
    amount = amount.otherwise(payload.extract_text("record", "$.amount"))
    return records.withColumn("record", payload.parse_payload("body")).withColumns(
        {
            field.name: payload.extract_text("record", f"$.{field.name}")
            for field in _FIELDS
        }
        | {"amount": amount, "metadata": metadata, "readable": F.isnotnull("record")}
    )


def _extract_xml_fields(records: DataFrame) -> DataFrame:
    """Extract fields as strings and flag whether the body is a single ``transaction`` element.

    Spark's parser is case-insensitive and ignores both the root's name and any trailing content.
    To validate these, the body is wrapped in another root with an end marker, and tag names with
    uppercase letters are doubled so that they no longer match the schema.
    """
    element = F.regexp_replace("body", _XML_DECLARATION, "")
    element = F.regexp_replace(element, _XML_CDATA_OR_CAPITALIZED_TAG, "$1$2$3$3")
    wrapped = F.concat(
        F.lit("<record>"), element, F.lit("<end_mark>end</end_mark></record>")
    )
    parsed = F.from_xml(
        wrapped, _XML_SCHEMA, {"columnNameOfCorruptRecord": "corrupt_text"}
    )

    def trim_to_null(value: Column) -> Column:
        return F.nullif(F.btrim(value, F.lit(" \t\r\n")), F.lit(""))

    def parse_line_item(item: Column) -> Column:
        quantity = payload.parse_int(trim_to_null(item["qty"]))
        return F.struct(trim_to_null(item["sku"]).alias("sku"), quantity.alias("qty"))

    record = F.get("parsed.transaction", 0)
    metadata = F.struct(
        trim_to_null(record["metadata"]["promo"]).alias("promo"),
        F.transform(record["metadata"]["items"]["item"], parse_line_item).alias(
            "items"
        ),
    )
    is_well_formed = (
        F.col("body").rlike(_XML_RECORD)
        & F.isnull("parsed.corrupt_text")
        & F.isnotnull("parsed.end_mark")
        & F.array_size("parsed.transaction").eqNullSafe(1)
    )
    return records.withColumn("parsed", parsed).withColumns(
        {field.name: trim_to_null(record[field.name]) for field in _FIELDS}
        | {
            "metadata": F.when(record["metadata"].isNotNull(), F.to_json(metadata)),
            "readable": is_well_formed,
        }
    )
