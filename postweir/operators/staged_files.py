"""Parse collectors' CSV files into validated records.

Spark's CSV reader cannot report an unclosed quote at the end of a file or identify a file with an
invalid header, so records and fields are parsed with regular expressions in the JVM. All
quantifiers are possessive, so parsing is linear in file size and field length is unlimited.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    concat,
    create_map,
    element_at,
    expr,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    struct,
    substring_index,
    transform,
    when,
)

from postweir.operators.ordered import (
    RangePartitioner,
    forward_fill,
    lag_value,
    running_sum,
)
from postweir.operators.skew import join_lookup
from postweir.schema import DATASETS, STAGED_COLUMNS
from postweir.sources.scratch import materialize

# File name of a daily staged file; captures the dataset and date.
_FILE_NAME_PATTERN = r"dataset_(posts|users|retweets)_(\d{4}-\d\d-\d\d)\.csv\z"

_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"?+)?+[^,\n]*+'
_RECORD_PATTERN = rf"(?=[^\n]){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_UNCLOSED_QUOTE_PATTERN = rf'^(?:{_FIELD_PATTERN},)*+"{_QUOTED_CONTENT_PATTERN}\z'
_RECORDS_PER_SLICE = 1000


def parse_file_date(path: Column | str) -> Column:
    """Parse the date from a staged file name, or return null if the name does not match."""
    return regexp_extract(path, _FILE_NAME_PATTERN, 2).try_cast("date")


def validate_staged_files(
    staged: DataFrame, datasets: Sequence[str] = DATASETS
) -> DataFrame:
    """Parse the staged files of ``datasets`` into records and validate them.

    The input has either ``path`` and ``content`` or ``path``, ``line_no`` and ``line``.
    Each output row has its file's ``path``, ``dataset`` and ``status`` (``stored``, ``empty`` or
    ``bad_header``), a ``record_no``, the ``raw`` text, its ``fields``, and the rejection
    ``reason``, if any. Record 0 is the header or the text of a rejected file, so every file has
    at least one row.
    """
    dataset_files = staged.withColumn(
        "dataset", regexp_extract("path", _FILE_NAME_PATTERN, 1)
    ).filter(col("dataset").isin(*datasets) & parse_file_date("path").isNotNull())
    records = (
        _split_into_records(dataset_files)
        if "content" in staged.columns
        else _merge_multiline_records(dataset_files)
    )
    expected_field_counts = create_map(
        *(
            lit(value)
            for name in datasets
            for value in (name, len(STAGED_COLUMNS[name]))
        )
    )
    fields = regexp_extract_all(concat(lit(","), "raw"), lit(f",({_FIELD_PATTERN})"), 1)
    reason = (
        when(col("status") != "stored", col("status"))
        .when(
            element_at("fields", -1).rlike(rf'^"{_QUOTED_CONTENT_PATTERN}\z'),
            "open_quote",
        )
        .when(size("fields") != expected_field_counts[col("dataset")], "field_count")
    )
    return records.withColumn("fields", fields).withColumns(
        {"reason": reason, "fields": transform("fields", _unquote_field)}
    )


def _file_status(first_line: Column) -> Column:
    expected_headers = create_map(
        *(
            lit(text)
            for name in DATASETS
            for text in (name, ",".join(STAGED_COLUMNS[name]))
        )
    )
    status = when(first_line.isNull(), "empty")
    return status.when(
        first_line != expected_headers[col("dataset")], "bad_header"
    ).otherwise("stored")


def _split_into_records(files: DataFrame) -> DataFrame:
    first_line = when(col("content") != "", substring_index("content", "\n", 1))
    raw_records = when(
        col("status") == "stored",
        regexp_extract_all("content", lit(_RECORD_PATTERN), 0),
    ).otherwise(array("content"))
    records = files.withColumn("status", _file_status(first_line)).select(
        "path", "dataset", "status", posexplode(raw_records).alias("record_no", "raw")
    )
    # One file may contain a large share of all records, so repartition before the expensive steps.
    return records.repartition("path", expr(f"record_no div {_RECORDS_PER_SLICE}"))


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Reassemble multiline records without moving a whole file into one partition.

    Each line preserves, toggles or overwrites the in-quotes state. The state at the start of a
    line is therefore the last overwritten value, inverted once for each toggle since then.
    """
    file_statuses = lines.filter("line_no = 0").select(
        "path", _file_status(col("line")).alias("status")
    )
    lines = join_lookup(lines, file_statuses, ["path"])
    opens_quote, keeps_quote_open = (
        concat(lit(prefix), "line").rlike(_UNCLOSED_QUOTE_PATTERN)
        for prefix in ("", '"')
    )
    accepted_lines = lines.filter("status = 'stored'").withColumns(
        {
            "flips": (opens_quote & ~keeps_quote_open).cast("int"),
            "sets": when(opens_quote == keeps_quote_open, opens_quote),
        }
    )
    accepted_lines = materialize(accepted_lines)
    partitioner = RangePartitioner.measure(accepted_lines, "path", "line_no")
    window_steps = {
        "flipped": running_sum("flips"),
        "base": forward_fill(expr("int(sets) - flipped")),
        "was_open": lag_value(expr("pmod(coalesce(base, 0) + flipped, 2) = 1")),
        "record_no": running_sum(
            expr("int(line_no > 0 AND NOT was_open AND line != '')")
        ),
    }
    for name, step in window_steps.items():
        accepted_lines = partitioner.window(accepted_lines, ["line_no"], **{name: step})
    sorted_lines = sort_array(collect_list(struct("line_no", "line")))["line"]
    rejected_lines = lines.filter("status != 'stored'").selectExpr(
        "path", "dataset", "status", "0 AS record_no", "coalesce(line, '') AS raw"
    )
    return (
        accepted_lines.filter("was_open OR line != ''")
        .groupBy(
            "path", "dataset", "status", col("record_no").cast("int").alias("record_no")
        )
        .agg(array_join(sorted_lines, "\n").alias("raw"))
        .unionByName(rejected_lines)
    )


def _unquote_field(field: Column) -> Column:
    """Unquote and unescape a CSV field, returning null if it is empty."""
    unquoted = regexp_replace(field, rf'^"({_QUOTED_CONTENT_PATTERN})"', "$1")
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), replace(unquoted, lit('""'), lit('"')))
        .otherwise(field)
    )


def accepted_rows(validated: DataFrame, dataset: str) -> DataFrame:
    """Return a dataset's accepted records as string columns named after its header."""
    columns = (
        f"get(fields, {i}) AS {name}" for i, name in enumerate(STAGED_COLUMNS[dataset])
    )
    accepted = validated.filter("reason IS NULL AND record_no > 0")
    return accepted.filter(col("dataset") == dataset).selectExpr(*columns)


def rejected_records(validated: DataFrame) -> DataFrame:
    """Return the raw text, location and rejection reason of rejected files and records."""
    return validated.filter("reason IS NOT NULL").drop("status", "fields")


def build_file_report(validated: DataFrame) -> DataFrame:
    """Return each file's status and its stored and rejected record counts."""
    return validated.groupBy("path", "dataset", "status").agg(
        expr("count_if(record_no > 0 AND reason IS NULL) AS stored_rows"),
        expr("count_if(record_no > 0 AND reason IS NOT NULL) AS rejected_rows"),
    )
