"""Keyed upserts into a Parquet table that rewrite only the files containing changed rows.

A merge is planned first, then applied. The plan has one row per source row and contains
everything downstream steps need to publish the changes or refresh dependent data.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orelake.functions.text import quoted
from orelake.operators.frames import is_large, union_by_name
from orelake.operators.joins import (
    join_on_unskewed_key,
    lookup_join,
    prefilter_for_join,
)
from orelake.operators.quality import NoNulls, UniqueKey, enforce, make_row_count_audit
from orelake.operators.sifting import should_use_bloom_filter, bloom_filter_join
from orelake.scratch import materialize
from orelake.session import map_concurrently, run_concurrently
from orelake.sources.table import FILE_METADATA_COLUMN, FILE_PATH_COLUMN, Table

ACTION_COLUMN = "merge_action"
BEFORE_COLUMN = "before"

INSERTED = "inserted"
UPDATED = "updated"
DELETED = "deleted"
KEPT = "kept"


def plan_merge(
    table: Table,
    source_df: DataFrame,
    key: str,
    *,
    required: Sequence[str] = (),
    recall: Sequence[str] = (),
    when_matched: Column | None = None,
    source_lasts: bool = False,
) -> DataFrame:
    """Determine the merge action for each source row without modifying `table`.

    The source is read multiple times. The merge fails if it has duplicate keys, or nulls in the
    key or a `required` column. The plan contains the source columns plus:

    BEFORE_COLUMN: the matching target row's partition value, `recall` columns and file_path, or
        null if there is no match. No other data is read from the table.
    ACTION_COLUMN: INSERTED if unmatched. Otherwise UPDATED, or the value of `when_matched`, which
        may reference BEFORE_COLUMN. Only UPDATED and DELETED modify the target row.

    Set `source_lasts` only if the source is persisted and unaffected by changes to the table.
    A large plan then rereads unmatched rows from the source instead of materializing them.
    """
    checks = [NoNulls(list(dict.fromkeys([key, *required]))), UniqueKey([key])]
    table.recover()
    before_columns = [
        name for name in table.columns if name in (table.partition_by, *recall)
    ]
    target_df = table.read(with_file=True)
    before_df = target_df.select(
        key, F.struct(*before_columns, FILE_PATH_COLUMN).alias(BEFORE_COLUMN)
    )
    action = F.when(F.isnull(BEFORE_COLUMN), INSERTED)
    action = action.otherwise(UPDATED if when_matched is None else when_matched)

    def build_plan() -> DataFrame:
        if not (is_large(source_df) or is_large(target_df)):
            joined_df = source_df.join(
                prefilter_for_join(before_df, source_df, key), key, "left"
            )
            return materialize(joined_df.withColumn(ACTION_COLUMN, action))
        # Find matches using only the keys to avoid shuffling unmatched source rows.
        (matched_df,) = bloom_filter_join(
            before_df, source_df.select(key), key, "left_semi"
        )
        plan_df = union_by_name(
            bloom_filter_join(source_df, matched_df, key, "left")
        ).withColumn(ACTION_COLUMN, action)
        return plan_df if source_lasts else materialize(plan_df, dense=True)

    validate_source = partial(enforce, source_df, checks, f"merge into {table.path}")
    _, plan_df = run_concurrently(table.spark, validate_source, build_plan)
    return plan_df


def get_affected_values(plan_df: DataFrame, column: str) -> DataFrame:
    """Return changed rows' distinct old and new values of a `column` captured in BEFORE_COLUMN."""
    values = F.when(F.isnull(BEFORE_COLUMN), F.array(column))
    values = values.otherwise(F.array(column, f"{BEFORE_COLUMN}.{column}"))
    return (
        _filter_changed_rows(plan_df).select(F.explode(values).alias(column)).distinct()
    )


def apply_merge(
    table: Table, plan_df: DataFrame, key: str, write_id: str | None = None
) -> None:
    """Rewrite the files containing updated or deleted rows, and add the inserted rows.

    Cost scales with the changes, not with the size of the table or the affected partitions.
    Large sets of files are rewritten in batches, and keys remain unique after each batch. If the
    merge is interrupted between batches, rerunning it with the same source completes it.
    """
    changes_df = _filter_changed_rows(plan_df)
    is_insert = F.col(ACTION_COLUMN) == INSERTED
    is_delete = (F.col(ACTION_COLUMN) == DELETED) & F.isnotnull(BEFORE_COLUMN)
    for file_group in table.portions_with(
        changes_df.select(f"{BEFORE_COLUMN}.file_path")
    ):
        target_df = table.read_portion(file_group)
        batch_df = changes_df
        if not (file_group.is_first and file_group.is_last):
            matched_df = changes_df.join(target_df.select(key), key, "left_semi")
            batch_df = materialize(
                union_by_name(
                    [
                        matched_df,
                        changes_df.filter(is_insert & F.lit(file_group.is_last)),
                    ]
                )
            )
        counts_df = batch_df.agg(F.count_if(is_insert), F.count_if(is_delete))
        target_count, (insert_count, delete_count) = run_concurrently(
            table.spark, target_df.count, counts_df.first
        )
        if not target_count + insert_count:
            continue
        removed_keys_df = batch_df.filter(~is_insert).select(key)
        upserts_df = batch_df.filter(F.col(ACTION_COLUMN) != DELETED)
        if is_large_merge := is_large(target_df) or is_large(batch_df):
            per_action_dfs = [
                upserts_df.filter(condition).select(*table.columns)
                for condition in (is_insert, ~is_insert)
            ]
            unchanged = bloom_filter_join(target_df, removed_keys_df, key, "left_anti")
            output_dfs = map_concurrently(
                table.spark, table.laid_out, [*unchanged, *per_action_dfs]
            )
        else:
            unchanged = join_on_unskewed_key(
                target_df, removed_keys_df, key, "left_anti"
            )
            output_dfs = [unchanged, upserts_df.select(*table.columns)]
        table.replace_portion(
            union_by_name(output_dfs),
            file_group,
            keep_layout=is_large_merge,
            audit=make_row_count_audit(
                target_count + insert_count - delete_count,
                subject=f"merge into {table.path}",
            ),
            write_id=write_id if file_group.is_last else None,
        )


def delete_matching(table: Table, key: Column, keys_df: DataFrame) -> None:
    """Delete rows whose `key` appears in `keys_df`, a single-column DataFrame of any size.

    Only files with matching rows are rewritten. An interrupted delete can be completed by a rerun.
    """
    table.recover()
    affected_files_df = filter_by_keys(table.read(with_file=True), key, keys_df).select(
        FILE_PATH_COLUMN
    )
    for file_group in table.portions_with(affected_files_df):
        if file_group.entries:
            retained_df = filter_by_keys(
                table.read_portion(file_group), key, keys_df, "left_anti"
            )
            table.replace_portion(
                retained_df,
                file_group,
                audit=make_row_count_audit(retained_df.count(), tolerance=0),
            )


def filter_by_keys(
    df: DataFrame, key: Column, keys_df: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Return rows whose `key` is among the distinct keys in `keys_df`; "left_anti" inverts this."""
    return lookup_join(
        df.withColumn("_key", key), keys_df.toDF("_key"), "_key", how
    ).drop("_key")


def merge(
    table: Table,
    source_df: DataFrame,
    key: str,
    on_plan: Callable[[DataFrame], object] | None = None,
    **plan_options,
) -> DataFrame:
    """Plan and apply a merge, then return the plan. `plan_options` are passed to `plan_merge`.

    The table is created if it does not exist. `on_plan` is called with the plan before the table
    is modified. This is the last chance to persist the old values, as a rerun cannot recover them.
    """
    plan_df = plan_merge(table, source_df, key, **plan_options)
    if on_plan is not None:
        on_plan(plan_df)
    apply_merge(table, plan_df, key)
    return plan_df


def read_with_actions(
    table: Table, plan_df: DataFrame, key: str, *plan_columns: str
) -> DataFrame:
    """Read the merged table with each row's merge action, or KEPT if it was not in the source."""
    df = table.read()
    actions_df = plan_df.select(key, ACTION_COLUMN, *plan_columns)
    if not is_large(df):
        output_dfs = [join_on_unskewed_key(df, actions_df, key, "left")]
    elif should_use_bloom_filter(df, actions_df):
        output_dfs = bloom_filter_join(df, actions_df, key, "left")
    else:
        output_dfs = _join_outcomes_by_file(table, actions_df, key)
    columns = dict.fromkeys([key, *df.columns, *actions_df.columns])
    return (
        union_by_name(output_dfs)
        .select(*map(quoted, columns))
        .fillna({ACTION_COLUMN: KEPT})
    )


def _join_outcomes_by_file(
    table: Table, actions_df: DataFrame, key: str
) -> list[DataFrame]:
    """Left join the table with `actions_df` and return the result as DataFrames to union.

    A large merge writes kept, inserted and updated rows to separate files. A key-only join finds
    the files whose rows all share one outcome, so only rows from the other files are shuffled.
    """
    df = table.read(with_file=True).withColumn(
        FILE_METADATA_COLUMN, F.xxhash64(FILE_PATH_COLUMN)
    )
    actions_df = actions_df.hint("merge")
    file_actions_df = (
        df.select(key, FILE_METADATA_COLUMN)
        .join(actions_df, key, "left")
        .drop(key)
        .distinct()
    )
    files_df = materialize(
        file_actions_df.withColumn(
            "_kinds", F.count("*").over(Window.partitionBy(FILE_METADATA_COLUMN))
        )
    )
    output_dfs = [
        lookup_join(df, files_df.filter("_kinds = 1"), FILE_METADATA_COLUMN, "inner")
    ]
    mixed_files_df = files_df.filter("_kinds > 1").select(FILE_METADATA_COLUMN)
    if not mixed_files_df.isEmpty():
        output_dfs.append(
            lookup_join(df, mixed_files_df, FILE_METADATA_COLUMN, "left_semi").join(
                actions_df, key, "left"
            )
        )
    return output_dfs


def _filter_changed_rows(plan_df: DataFrame) -> DataFrame:
    return plan_df.filter(F.col(ACTION_COLUMN).isin(INSERTED, UPDATED, DELETED))
