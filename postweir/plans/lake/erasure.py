"""Apply account erasure requests to the lake tables and the raw logs."""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import partial, reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_if,
    explode,
    expr,
    get_json_object,
    lit,
    regexp_extract_all,
    when,
)

from postweir.catalog import job
from postweir.functions.json_lines import is_single_json_object
from postweir.operators.skew import join_lookup, ensure_parallelism
from postweir.schema import COUNT, TEXT, struct_of
from postweir.session import run_concurrently
from postweir.sources import files
from postweir.sources.capture_logs import write_ordered_logs
from postweir.sources.scratch import (
    broadcast_if_small,
    materialize,
    materialize_with_metric,
    output_folder,
)
from postweir.sources.store import empty_dataframe, read_stored, store
from postweir.sources.tables import TABLE_SCHEMAS, read_table

# For each lake table, the account id column and the expressions selected for the job output.
ACCOUNT_COLUMNS = {
    "lake_posts": "user_id",
    "lake_users": "id",
    "lake_retweets": "retweet_user_id",
}
_REPORT_EXPRESSIONS = {
    "lake_posts": ("id AS post_id", "text AS label"),
    "lake_users": ("string(NULL) AS post_id", "screen_name AS label"),
    "lake_retweets": ("post_id", "source AS label"),
}
_LINE_KEY_COLUMNS = ["folder", "file_name", "line_no"]


@dataclass(frozen=True)
class ErasableTable:
    """A table partitioned by ``created_at`` that supports hard deletes.

    An erasure stages the retained rows of the affected partitions and journals its plan before
    overwriting them. If it is interrupted, the next erasure completes it from the staged rows.
    """

    spark: SparkSession
    root: str
    name: str

    def create_if_missing(self, df: DataFrame) -> None:
        """Create the table from ``df``, unless an earlier initial write completed."""
        if not files.exists(self.spark, self._journal("created")):
            store(df, self._path, "created_at", mode="static")
            files.write_text_atomically(self.spark, self._journal("created"), "")

    def read(self) -> DataFrame:
        """Read the current contents of the table."""
        return _fill_null_timestamps(
            read_stored(self.spark, self._path, TABLE_SCHEMAS[self.name])
        )

    def erase(self, accounts_df: DataFrame, account_count: int) -> None:
        """Delete rows for the given distinct ``user_id`` values, rewriting only their partitions."""
        self._finish()
        erasure_number = len(self._plans()) + 1
        account_column = ACCOUNT_COLUMNS[self.name]
        account_ids_df = accounts_df.select(col("user_id").alias(account_column))
        join_accounts = partial(
            join_lookup,
            lookup=account_ids_df,
            keys=[account_column],
            lookup_rows=account_count,
        )
        table_df = self.spark.read.schema(TABLE_SCHEMAS[self.name]).parquet(self._path)
        folder_expr = expr("split_part(_metadata.file_path, '/', -2) AS folder")
        matched_df = join_accounts(
            _fill_null_timestamps(
                table_df.select(account_column, "created_at", folder_expr)
            )
        )
        counts_df = matched_df.groupBy(
            col(account_column).alias("user_id"), "created_at", "folder"
        ).count()
        counts_df = store(
            counts_df, self._journal(f"removed/erasure={erasure_number}"), mode="static"
        )
        if partition_dirs := dict(
            counts_df.select("created_at", "folder").distinct().collect()
        ):
            affected_df = _fill_null_timestamps(table_df).filter(
                col("created_at").isin(*partition_dirs)
            )
            store(
                join_accounts(affected_df, how="left_anti"),
                self._journal("staying"),
                mode="static",
            )
            files.write_text_atomically(
                self.spark,
                self._journal(f"plans/{erasure_number:09}"),
                json.dumps(partition_dirs),
            )
            self._finish()

    def removed_rows(self) -> DataFrame:
        """Return the total rows deleted per ``user_id``, in a column named after the table."""
        schema = struct_of(user_id=TEXT, count=COUNT, erasure=COUNT)
        counts_df = read_stored(self.spark, self._journal("removed"), schema)
        planned_df = counts_df.filter(col("erasure") <= len(self._plans()))
        return planned_df.groupBy("user_id").agg(F.sum("count").alias(self.name))

    @property
    def _path(self) -> str:
        return f"{self.root}/{self.name}"

    def _journal(self, entry: str) -> str:
        return f"{self.root}/erasures/{self.name}/{entry}"

    def _plans(self) -> list[str]:
        return files.list_folder(self.spark, self._journal("plans"))

    def _finish(self) -> None:
        """Apply the pending erasure plan, if there is one."""
        spark = self.spark
        schema = TABLE_SCHEMAS[self.name]
        for plan in set(self._plans()) - set(
            files.list_folder(spark, self._journal("done"))
        ):
            partition_dirs = json.loads(
                files.read_text(spark, self._journal(f"plans/{plan}"))
            )
            retained_df = read_stored(spark, self._journal("staying"), schema)
            store(retained_df, self._path, "created_at")
            rewritten_partitions = {
                partition
                for (partition,) in retained_df.select("created_at")
                .distinct()
                .collect()
            }
            empty_df = empty_dataframe(spark, schema).drop("created_at")
            for partition in partition_dirs.keys() - rewritten_partitions:
                store(
                    empty_df,
                    f"{self._path}/{unquote(partition_dirs[partition])}",
                    mode="static",
                )
            files.write_text_atomically(spark, self._journal(f"done/{plan}"), "")
            store(empty_df, self._journal("staying"), mode="static")


def _fill_null_timestamps(stored: DataFrame) -> DataFrame:
    """Restore empty ``created_at`` partition values, which read back as null but never were."""
    return stored.fillna("", ["created_at"])


def get_erasure_accounts(requests_df: DataFrame) -> DataFrame:
    """Return each ``user_id`` that requested erasure, with its earliest ``requested_at``."""
    valid_df = requests_df.filter("user_id IS NOT NULL")
    return valid_df.groupBy("user_id").agg(F.min("requested_at").alias("requested_at"))


def redact_account_lines(lines_df: DataFrame, accounts_df: DataFrame) -> DataFrame:
    """Blank the log lines posted or originally authored by the accounts, and flag them ``erased``.

    A line that is not a single JSON object is blanked if any full digit sequence matches an id.
    """
    json_paths = ("$.user.id_str", "$.retweeted_status.user.id_str")
    json_ids = when(
        is_single_json_object("line"),
        array(*(get_json_object("line", p) for p in json_paths)),
    )
    candidate_ids = array_distinct(
        json_ids.otherwise(regexp_extract_all("line", lit("[0-9]+"), 0))
    )
    matched_df = (
        ensure_parallelism(lines_df)
        .select(*_LINE_KEY_COLUMNS, explode(candidate_ids).alias("user_id"))
        .join(broadcast_if_small(accounts_df.select("user_id")), "user_id", "left_semi")
        .selectExpr(*_LINE_KEY_COLUMNS, "true AS erased")
    )
    flagged_df = lines_df.join(
        broadcast_if_small(matched_df.distinct()), _LINE_KEY_COLUMNS, "left"
    )
    return flagged_df.selectExpr(
        *_LINE_KEY_COLUMNS,
        "erased IS NOT NULL AS erased",
        "if(erased, '', line) AS line",
    )


@job
def erase_accounts(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Delete the accounts that requested erasure from the three lake tables.

    Writes a receipt per account and, per table, a count of rows with a missing or invalid account
    id, which no request can match. Returns the remaining rows.
    """
    root = f"{output_folder(spark, out)}/erasable"
    accounts_df, account_count = materialize_with_metric(
        get_erasure_accounts(read_table(spark, data_dir, "erasure_requests")),
        count("*"),
    )

    def erase_from_table(name: str) -> ErasableTable:
        table = ErasableTable(spark, root, name)
        table.create_if_missing(read_table(spark, data_dir, name))
        table.erase(accounts_df, account_count)
        return table

    receipts_df, remaining_dfs, report_dfs = accounts_df, [], []
    for table in run_concurrently(
        spark, *(partial(erase_from_table, name) for name in ACCOUNT_COLUMNS)
    ):
        table_name_expr = f"'{table.name}' AS table_name"
        account_column = ACCOUNT_COLUMNS[table.name]
        columns = (
            f"{account_column} AS user_id",
            *_REPORT_EXPRESSIONS[table.name],
            "request_datetime",
            "created_at",
        )
        invalid_count_expr = rf"count(*) - count_if({account_column} RLIKE r'^[0-9]+\z') AS rows_without_account"
        remaining_dfs.append(table.read().selectExpr(table_name_expr, *columns))
        report_dfs.append(table.read().selectExpr(table_name_expr, invalid_count_expr))
        receipts_df = receipts_df.join(table.removed_rows(), "user_id", "left")
    run_concurrently(
        spark,
        lambda: store(receipts_df.fillna(0), f"{root}/receipts", mode="static"),
        lambda: store(
            reduce(DataFrame.unionByName, report_dfs), f"{root}/report", mode="static"
        ),
    )
    return reduce(DataFrame.unionByName, remaining_dfs)


@job
def erase_from_logs(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Redact the accounts that requested erasure from the raw logs to prevent re-ingestion.

    Redacted lines are left blank to preserve line numbers. Writes the cleaned logs and a count of
    redacted lines per file, and returns all lines.
    """
    out = output_folder(spark, out)
    accounts_df = get_erasure_accounts(read_table(spark, data_dir, "erasure_requests"))
    lines_df = materialize(
        redact_account_lines(read_table(spark, data_dir, "log_lines"), accounts_df)
    )
    report_df = lines_df.groupBy("folder", "file_name").agg(
        count_if("erased").alias("erased_lines")
    )
    run_concurrently(
        spark,
        lambda: write_ordered_logs(lines_df, f"{out}/cleaned_logs"),
        lambda: store(report_df, f"{out}/cleaned_logs_report", mode="static"),
    )
    return lines_df
