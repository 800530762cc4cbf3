"""Incrementally update a stored call graph from new raw dumps, without rereading earlier files.

New dumps can increase an edge's totals, decrease them or delete the edge: a newer record of a call
replaces the older one, and an owner's second dump causes the first to be deduplicated. The store
therefore keeps the latest record of each call, and running totals of each edge as reported by both
endpoints. Each batch computes deltas to these totals and derives the edge updates and the change
log from them.

The cost of a batch scales with its own size. The latest records are bucketed, so they are never
reshuffled, and only the quarter partitions that the batch covers are read. An edge's reports are
stored under both endpoints and sorted by number, so a batch reads only its owners' row groups.
"""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    struct,
    when,
)

from dialgraph import schemas
from dialgraph.operators import dumps
from dialgraph.operators.calls import has_person_peer, orient_calls, filter_person_calls
from dialgraph.operators.keyed import skew_safe_join
from dialgraph.plans.ingest import REJECTS
from dialgraph.schemas import CALL_KEY, OWNER
from dialgraph.session import meanwhile, together
from dialgraph.sources.skipping import Keys
from dialgraph.sources.store import BY_CALL_QUARTER, Batch, Store, Table
from dialgraph.sources.text_files import FILE_ORDER, file_patterns, read_lines
from dialgraph.sources.workspace import scratch_space

_ENDS = ("src", "dst")
# Each endpoint has two pairs of call seconds and call count: one over its deduplicated records,
# and one (``lone_*``) over all records in its only dump. The latter is zero after a second dump.
_MEASURES = ("sum", "cnt", "lone_sum", "lone_cnt")
_TOTALS = [f"{end}_{measure}" for end in _ENDS for measure in _MEASURES]

EDGES = Table("edges", schemas.EDGES, key=_ENDS)
CHANGES = Table(
    "edge_changes",
    "batch STRING, src STRING, dst STRING, change_type STRING, "
    "calltime_sum BIGINT, calltime_cnt BIGINT",
)
# ``before`` holds the edge's totals from before this row was written.
REPORTS = Table(
    "reports_by_end",
    f"{OWNER} STRING, src STRING, dst STRING, {' BIGINT, '.join(_TOTALS)} BIGINT, "
    "before STRUCT<calltime_cnt BIGINT, calltime_sum BIGINT>",
    key=(OWNER, *_ENDS),
    order=(OWNER, *_ENDS),
)
# ``loser`` holds the fields needed to subtract the superseded record from the totals.
WINNERS = Table(
    "winning_copies",
    f"{schemas.CALLS}, {FILE_ORDER} STRING, loser STRUCT<call_time BIGINT, call_type_name STRING>",
    key=CALL_KEY,
    partition=BY_CALL_QUARTER,
    order=CALL_KEY,
    is_bucketed=True,
)
OWNERS = Table("owners", f"{OWNER} STRING, first_dump_cnt BIGINT", order=(OWNER,))

# Deduplication sort key: the record with the greatest value is kept for each call.
_COPY = ("created_time", FILE_ORDER, "dump_id", "call_pos")
_DETAILS = ("call_address", "call_time", "call_type_name")


def refresh_from_lines(lines: DataFrame, store: Store) -> DataFrame:
    """Apply each unprocessed file in ``lines`` and return the change log."""
    file_names = [
        row.file_name for row in lines.select("file_name").distinct().collect()
    ]
    return _refresh(
        store, file_names, lambda name: lines.filter(col("file_name") == name)
    )


def refresh_from_files(dump_glob: str, store: Store) -> DataFrame:
    """Apply each unprocessed file matching ``dump_glob`` and return the change log.

    Files are identified and ordered by name, so the archive can be moved, but file names must be
    unique.
    """
    paths = file_patterns(store.spark, dump_glob)

    def read_file(name: str) -> DataFrame:
        lines = read_lines(store.spark, paths[name], store.version)
        return lines.withColumn(FILE_ORDER, lit(name))

    return _refresh(store, paths, read_file)


def apply_lines(lines: DataFrame, store: Store, name: str) -> None:
    """Apply raw lines as one batch: upsert ``EDGES`` and append to ``CHANGES`` and ``REJECTS``."""
    spark = store.spark
    lines = (
        lines if FILE_ORDER in lines.columns else lines.withColumn(FILE_ORDER, lit(""))
    )
    with scratch_space(spark, "edge-refresh") as scratch, store.batch(name) as batch:
        parsed = scratch.save(dumps.parse_dumps(lines, keep=[FILE_ORDER]))
        with meanwhile(
            spark, lambda: batch.append(REJECTS, dumps.extract_rejects(parsed))
        ):
            changes = _build_change_log(_update_reports(parsed, batch)).withColumn(
                "batch", lit(name)
            )
            saved_changes = batch.append(CHANGES, changes)
            batch.upsert(EDGES, saved_changes, delete=col("change_type") == "delete")


def read_stored_reports(store: Store, numbers: DataFrame | None = None) -> DataFrame:
    """Read each edge's totals as reported by its caller and callee, with zeros where unreported.

    If ``numbers`` is given, only the edges of its ``user_mobile`` values are read.
    """
    if numbers is None:
        reports = store.read(REPORTS).filter(col(OWNER) == col("src"))
    else:
        reports = store.read(REPORTS, Keys.of(numbers, OWNER)).drop(OWNER).distinct()
    endpoint_totals = (
        _reported_total(end, measure) for end in _ENDS for measure in ("sum", "cnt")
    )
    return reports.select(*_ENDS, *endpoint_totals)


def _refresh(
    store: Store, file_names: Iterable[str], read_file: Callable[[str], DataFrame]
) -> DataFrame:
    for name in sorted(set(file_names).difference(store.batches())):
        apply_lines(read_file(name), store, name)
    return store.read(CHANGES).withColumnRenamed("batch", "file_name")


def _update_reports(parsed: DataFrame, batch: Batch) -> DataFrame:
    """Write the new owners, latest call records and reports, and return the upserted reports."""
    store = batch.store
    dumps_with_owner = dumps.filter_has_owner(parsed)
    calls = dumps.extract_calls(parsed, keep=[FILE_ORDER]).filter(has_person_peer())
    owner_keys, (quarters, record_count) = together(
        store.spark,
        lambda: Keys.of(dumps_with_owner, OWNER),
        lambda: calls.agg(WINNERS.partitions_met(), count("*")).first(),
    )
    batch_owners = dumps_with_owner.groupBy(OWNER).agg(
        count("*").alias("first_dump_cnt")
    )
    # False positives among the candidates are harmless, since they match no owner in this batch.
    existing_owners = owner_keys.candidates(store.read(OWNERS))
    latest_calls = calls.groupBy(*CALL_KEY).agg(
        F.max(struct(*_COPY, *_DETAILS)).alias("copy")
    )

    def upsert_latest_calls() -> DataFrame:
        calls_with_stored = batch.with_stored(
            WINNERS, latest_calls, owner_keys, quarters, record_count
        )
        return batch.upsert(WINNERS, _filter_new_or_updated_calls(calls_with_stored))

    upserted_calls, new_owners = together(
        store.spark,
        upsert_latest_calls,
        lambda: batch.append(
            OWNERS, batch_owners.join(existing_owners, OWNER, "left_anti")
        ),
    )
    single_dump_calls = skew_safe_join(
        calls, new_owners.filter("first_dump_cnt = 1").select(OWNER), OWNER, "left_semi"
    )
    reports = _apply_report_deltas(
        _compute_deltas(upserted_calls, single_dump_calls),
        store.read(REPORTS, owner_keys),
    )
    reports_by_endpoint = reports.withColumn(OWNER, explode(array(*_ENDS)))
    return batch.upsert(
        REPORTS, reports_by_endpoint, delete=_reconciled_edge()["calltime_cnt"] == 0
    )


def _filter_new_or_updated_calls(calls_with_stored: DataFrame) -> DataFrame:
    """Return the batch's calls that have no stored record or are newer than the stored one."""

    def stored_struct(*names: str) -> Column:
        return struct(*(col("stored")[name].alias(name) for name in names))

    is_new_or_updated = col("stored").isNull() | (
        col("copy") > stored_struct(*_COPY, *_DETAILS)
    )
    superseded = stored_struct("call_time", "call_type_name").alias("loser")
    return calls_with_stored.filter(is_new_or_updated).select("*", "copy.*", superseded)


def _compute_deltas(
    upserted_calls: DataFrame, single_dump_calls: DataFrame
) -> DataFrame:
    """Compute each call record's signed delta to the ``_MEASURES`` of its owner's edge report."""

    def select_deltas(
        calls: DataFrame, *measures: str, keep: Sequence[str] = ()
    ) -> DataFrame:
        return orient_calls(filter_person_calls(calls), keep).selectExpr(
            "reporter", *_ENDS, *measures
        )

    signed_calls = upserted_calls.selectExpr(
        *CALL_KEY,
        "dump_id",
        "call_pos",
        "stack(2, 1L, call_time, call_type_name, -1L, loser.call_time, loser.call_type_name) "
        "AS (sign, call_time, call_type_name)",
    )
    return (
        select_deltas(
            signed_calls, "sign * call_time", "sign", "0L", "0L", keep=["sign"]
        )
        .union(select_deltas(single_dump_calls, "0L", "0L", "call_time", "1L"))
        .toDF(OWNER, *_ENDS, *_MEASURES)
    )


def _apply_report_deltas(steps: DataFrame, stored_reports: DataFrame) -> DataFrame:
    """Apply the deltas in ``steps`` to the batch owners' reports and return the changed edges."""
    # An owner with stored single-dump totals now has another dump, so subtract those totals.
    retractions = (
        f"-if({OWNER} = src, src_{name}, dst_{name}) AS {name}"
        for name in _MEASURES[2:]
    )
    endpoint_deltas = [
        expr(
            f"zeroifnull(sum({measure}) FILTER (WHERE {OWNER} = {end})) AS {end}_{measure}_step"
        )
        for end in _ENDS
        for measure in _MEASURES
    ]
    return (
        steps.unionByName(
            stored_reports.selectExpr("*", *retractions), allowMissingColumns=True
        )
        .groupBy(*_ENDS)
        .agg(
            *endpoint_deltas,
            *(expr(f"zeroifnull(max({name})) AS {name}") for name in _TOTALS),
        )
        .filter(" OR ".join(f"{name}_step != 0" for name in _TOTALS))
        .select(
            *_ENDS,
            *(expr(f"{name} + {name}_step AS {name}") for name in _TOTALS),
            _reconciled_edge().alias("before"),
        )
    )


def _reported_total(end: str, measure: str) -> Column:
    """Return an endpoint's effective total for ``measure``.

    Single-dump totals cover a superset of the deduplicated records, so the greater total applies.
    """
    return greatest(f"{end}_{measure}", f"{end}_lone_{measure}").alias(
        f"{end}_{measure}"
    )


def _reconciled_edge() -> Column:
    """Select the endpoint report with the most calls, breaking ties by call seconds."""

    def report_struct(end: str) -> Column:
        return struct(
            *(
                _reported_total(end, measure).alias(f"calltime_{measure}")
                for measure in ("cnt", "sum")
            )
        )

    return greatest(*map(report_struct, _ENDS))


def _build_change_log(reports: DataFrame) -> DataFrame:
    edges = reports.filter(col(OWNER) == col("src")).withColumn(
        "edge", _reconciled_edge()
    )
    edge_exists = col("edge.calltime_cnt") > 0
    change_type = when(col("before.calltime_cnt") == 0, "insert").when(
        edge_exists, "update"
    )
    measures = ("calltime_sum", "calltime_cnt")
    return edges.filter("edge != before").select(
        *_ENDS,
        change_type.otherwise("delete").alias("change_type"),
        *(when(edge_exists, col("edge")[name]).alias(name) for name in measures),
    )
