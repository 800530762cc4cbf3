"""Call-record analytics on Spark.

DUMPS, EDGES, VERTICES and WATCHLIST are files, directories or globs. DATA is a directory of Parquet
tables. OUTPUT must not exist yet. STORE is created on first use; later runs resume from it.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from typing import Literal, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from dialgraph.algorithms import pagerank as ranking
from dialgraph.learning import overdue_model, scorecard, segments
from dialgraph.operators import exposure, graph, sketches
from dialgraph.operators.call_audits import trace_pair_calls
from dialgraph.operators.calls import merge_calls
from dialgraph.operators.dumps import extract_calls as calls_of
from dialgraph.operators.dumps import filter_has_owner, parse_dumps
from dialgraph.operators.edges import edges_from_prefix, edges_to
from dialgraph.operators.keyed import ListTooLong
from dialgraph.plans import (
    account_history,
    archive,
    cohort_graph,
    contact_prediction,
    edge_refresh,
    exposure_update,
    graph_build,
    monthly,
    overdue,
    risk_ranking,
    saved_graph,
    upserts,
)
from dialgraph.queries import inputs
from dialgraph.queries.catalog import QUERIES
from dialgraph.queries.risk import subscriber_risk_features
from dialgraph.schemas import OWNER
from dialgraph.session import get_session
from dialgraph.sources.exports import DEFAULT_PARTS
from dialgraph.sources.files import Files
from dialgraph.sources.graph_csv import read_edges
from dialgraph.sources.link_index import LinkIndex, index_links
from dialgraph.sources.store import Store
from dialgraph.sources.tables import read_table, stream_table, table_counts
from dialgraph.sources.text_files import (
    FileTooLarge,
    read_lines,
    read_whole_files,
    stream_lines,
)
from dialgraph.sources.workspace import materialize, save_table, scratch_space
from dialgraph.streaming.bursts import start_bursts
from dialgraph.streaming.calls import start_daily_volume, start_new_calls
from dialgraph.streaming.dumps import start_graph, start_ingest
from dialgraph.streaming.overdue import start_alerts, start_exposure

Command = Callable[..., DataFrame | None]

COMMANDS: dict[str, Command] = {}


def command(function: Command) -> Command:
    """Register a function as a subcommand; its parameters after ``spark`` become CLI arguments."""
    COMMANDS[function.__name__.replace("_", "-")] = function
    return function


@command
def build_graph(
    spark,
    dumps: str,
    output: str,
    parts: int = DEFAULT_PARTS,
    single_file: bool = True,
    rows_per_part: int | None = None,
) -> DataFrame:
    """Build the call graph from raw dumps and publish its edges and vertices as CSV."""
    tables = graph_build.build_graph_from_files(
        spark,
        dumps,
        output,
        parts=parts,
        single_file=single_file,
        rows_per_part=rows_per_part,
    )
    return table_counts(**tables)


@command
def export_monthly(
    spark, table: Literal["edges", "vertices", "subscribers"], dumps: str, output: str
) -> DataFrame:
    """Export one CSV per monthly dump file; DUMPS may be a single file."""
    export_fn = {
        "edges": monthly.export_edges,
        "vertices": monthly.export_vertices,
        "subscribers": monthly.export_subscribers,
    }[table]
    exported = export_fn(read_lines(spark, dumps), output)
    return (
        exported.groupBy(monthly.FILE_NAME_COLUMN)
        .count()
        .orderBy(monthly.FILE_NAME_COLUMN)
    )


@command
def audit_monthly(spark, dumps: str) -> DataFrame:
    """Count the irregular and usable calls in each monthly dump file."""
    return monthly.audit_calls(read_lines(spark, dumps)).orderBy(
        monthly.FILE_NAME_COLUMN
    )


@command
def archive_calls(spark, dumps: str, output: str) -> DataFrame:
    """Archive deduplicated calls from raw dumps by month, with parsed timestamps."""
    archived = archive.archive_calls(read_lines(spark, dumps), output)
    return archived.groupBy("call_month").count().orderBy("call_month")


@command
def track_accounts(spark, dumps: str, output: str) -> DataFrame:
    """Store the history of every account attribute in raw dumps and count versions per attribute."""
    history = account_history.build_history(read_lines(spark, dumps), output)
    return history.groupBy("field_name").count().orderBy("field_name")


@command
def accounts(spark, tracked: str, time: str) -> DataFrame:
    """List the accounts as of TIME, where TRACKED is the output of track-accounts."""
    return account_history.read_accounts_as_of(
        spark, tracked, datetime.fromisoformat(time)
    )


@command
def refresh_edges(spark, dumps: str, store: str) -> DataFrame:
    """Incrementally update a stored call graph from new dump files."""
    changes = edge_refresh.refresh_from_files(dumps, Store(spark, store))
    return (
        changes.groupBy("file_name", "change_type")
        .count()
        .orderBy("file_name", "change_type")
    )


@command
def reports(spark, store: str, number: str) -> DataFrame:
    """List a number's edges as reported by each endpoint, from the refresh-edges store."""
    return edge_refresh.read_stored_reports(
        Store(spark, store), _create_single_number_df(spark, number)
    )


@command
def index_graph(spark, data_or_edges: str, store: str) -> None:
    """Index a graph's links by number for contact lookups."""
    index_links(_load_edges(spark, data_or_edges), Store(spark, store))


@command
def contacts(spark, store: str, number: str) -> DataFrame:
    """List a number's neighbours from the index-graph store."""
    return (
        LinkIndex(Store(spark, store))
        .links_of(_create_single_number_df(spark, number))
        .orderBy("dst")
    )


@command
def predict_contacts(
    spark, edges: str, output: str, later: str | None = None
) -> DataFrame:
    """Save each number's most likely new contacts; given a --later graph, report recall."""
    later_edges = None if later is None else _load_edges(spark, later)
    predictions = contact_prediction.predict(
        read_lines(spark, edges), output, later_edges
    )
    return predictions if later is None else spark.read.parquet(f"{output}/report")


@command
def rank(
    spark, dumps: str, watchlist: str, store: str, top: int = exposure.TOP_SIZE
) -> DataFrame:
    """Rank the numbers in raw dumps by exposure to the watchlist."""
    lines = read_lines(spark, dumps)
    files = read_whole_files(spark, watchlist)
    return risk_ranking.rank_from_dumps(lines, files, Store(spark, store), top)


@command
def load_edges(spark, edges: str, output: str, strict: bool = False) -> DataFrame:
    """Load an edge CSV export into a typed table; quarantine bad lines, or fail with --strict."""
    return table_counts(
        edges=saved_graph.load_edges(read_lines(spark, edges), output, strict)
    )


@command
def load_subscribers(spark, vertices: str) -> DataFrame:
    """List the numbers in a vertex CSV export that have their own dump."""
    return saved_graph.load_subscribers(read_lines(spark, vertices))


@command
def load_watchlist(spark, watchlist: str, output: str) -> DataFrame:
    """Load uploaded JSON files into a table of distinct overdue numbers."""
    numbers = overdue.load_watchlist(read_whole_files(spark, watchlist), output)
    return table_counts(watchlist=numbers)


@command
def check_graph(spark, edges: str, vertices: str, output: str) -> DataFrame:
    """Find numbers that are inconsistent between an edge export and its vertex export."""
    check = saved_graph.check_graph(
        read_lines(spark, edges), read_lines(spark, vertices), output
    )
    check.line_counts.show()
    return check.problems.groupBy("problem").count().orderBy("problem")


@command
def compact(spark, edges: str, vertices: str, output: str) -> None:
    """Compact an edge export and a vertex export into one file each."""
    saved_graph.compact(read_lines(spark, edges), read_lines(spark, vertices), output)


@command
def report_exposure(spark, edges: str, watchlist: str, output: str) -> DataFrame:
    """Save per-number exposure, the most exposed numbers and the exposed cohort."""
    lines = read_lines(spark, edges)
    files = read_whole_files(spark, watchlist)
    report = overdue.exposure_report(lines, files, output)
    report.cohort_tail.show()
    return report.top.orderBy("exposure_rank")


@command
def export_cohort(
    spark,
    edges: str,
    vertices: str,
    watchlist: str,
    output: str,
    size: int = exposure.COHORT_SIZE,
) -> DataFrame:
    """Publish the subgraph of overdue borrowers and their most exposed contacts."""
    exports = read_lines(spark, edges), read_lines(spark, vertices)
    files = read_whole_files(spark, watchlist)
    return cohort_graph.export_cohort_graph(*exports, files, output, size)


@command
def weigh(
    spark, edges: str, watchlist: str, output: str, shrink: float = graph.DEFAULT_SHRINK
) -> DataFrame:
    """Save random-walk transition weights, both unbiased and biased towards overdue neighbours."""
    lines = read_lines(spark, edges)
    files = read_whole_files(spark, watchlist)
    return table_counts(
        weights=overdue.transition_weights(lines, files, output, shrink)
    )


@command
def match_overdue(spark, vertices: str, watchlist: str, output: str) -> DataFrame:
    """Save the overdue borrowers who have their own dump."""
    lines = read_lines(spark, vertices)
    files = read_whole_files(spark, watchlist)
    return table_counts(matches=overdue.overdue_subscribers(lines, files, output))


@command
def upsert(
    spark, table: Literal["calls", "profiles"], data: str, store: str
) -> DataFrame:
    """Upsert new months into the stored deduplicated calls or best profiles."""
    upsert_fn, source_table = {
        "calls": (upserts.upsert_calls, "call_records"),
        "profiles": (upserts.upsert_profiles, "dump_profiles"),
    }[table]
    return table_counts(
        **{table: upsert_fn(read_table(spark, data, source_table), Store(spark, store))}
    )


@command
def update_exposure(spark, data: str, store: str, since: str) -> DataFrame:
    """Merge listings dated on or after SINCE into the stored exposure counts."""
    edges = read_table(spark, data, "call_edges")
    listings = read_table(spark, data, "overdue_numbers")
    start_time = datetime.fromisoformat(since)
    return exposure_update.apply_listings_since(
        edges, listings, Store(spark, store), start_time
    )


@command
def pagerank(
    spark,
    kind: Literal["plain", "biased", "from-overdue"],
    data: str,
    store: str,
    iterations: int = 20,
) -> DataFrame:
    """Rank all numbers in the stored graph by PageRank."""
    links = inputs.load_contact_links(spark, data)
    watchlist = inputs.load_overdue_watchlist(spark, data)
    if kind == "biased":
        weights = graph.biased_weights(links, watchlist)
        weight_col = "w2"
    else:
        weights = graph.compute_transition_weights(links)
        weight_col = "w1"
    restart_numbers = watchlist if kind == "from-overdue" else None
    scores = ranking.pagerank(
        weights, Store(spark, store), weight_col, restart_numbers, iterations
    )
    return scores.orderBy("score", ascending=False)


@command
def train(spark, data: str, output: str) -> DataFrame:
    """Train the overdue models and report their held-out metrics."""
    calls = read_table(spark, data, "call_records")
    return overdue_model.train(
        calls, inputs.load_overdue_watchlist(spark, data), output
    ).quality.orderBy("fold")


@command
def score(spark, data: str, trained: str) -> DataFrame:
    """Score subscribers with the models that the train command saved in TRAINED."""
    calls = read_table(spark, data, "call_records")
    return overdue_model.score(
        calls, inputs.load_overdue_watchlist(spark, data), trained
    )


@command
def fit_scorecard(spark, data: str, output: str) -> DataFrame:
    """Bin the subscribers' risk indicators and save the bins with their weights of evidence."""
    bins = scorecard.fit_bins(subscriber_risk_features(spark, data), output)
    return bins.orderBy("indicator", "bin")


@command
def apply_scorecard(
    spark, result: Literal["drift", "points"], data: str, bins: str
) -> DataFrame:
    """Compute applicant drift or per-applicant points using the BINS saved by fit-scorecard."""
    apply_fn = {
        "drift": scorecard.applicant_drift,
        "points": scorecard.applicant_points,
    }[result]
    return apply_fn(
        spark.read.parquet(bins), inputs.load_applicant_features(spark, data)
    )


@command
def segment(spark, data: str, output: str, k: int = 5) -> DataFrame:
    """Cluster subscribers by calling behaviour and report each segment's centroid and size."""
    calls = read_table(spark, data, "call_records")
    return segments.segment_subscribers(calls, output, k).centres.orderBy("segment")


@command
def summarise_reach(spark, data: str, output: str) -> DataFrame:
    """Save monthly distinct-count sketches of subscribers, peers and pairs."""
    monthly_sketches = sketches.build_monthly_sketches(
        read_table(spark, data, "call_records")
    )
    return sketches.estimate_monthly_reach(
        save_table(monthly_sketches, output)
    ).orderBy("call_month")


@command
def reach(spark, summaries: str, first_month: str, last_month: str) -> DataFrame:
    """Estimate the reach over a range of yyyy-MM months using only the saved sketches."""
    return sketches.estimate_reach_between(
        spark.read.parquet(summaries), first_month, last_month
    )


@command
def stream_files(
    spark,
    job: Literal["ingest", "graph"],
    dumps: str,
    store: str,
    every: str | None = None,
) -> None:
    """Stream raw dump files; without --every, process the available files and stop."""
    start_query = {"ingest": start_ingest, "graph": start_graph}[job]
    start_query(stream_lines(spark, dumps), store, every).awaitTermination()


@command
def stream_rows(
    spark,
    job: Literal["new-calls", "daily-volume", "bursts", "alerts", "exposure"],
    data: str,
    store: str,
    every: str | None = None,
) -> None:
    """Stream a table's Parquet files; without --every, process the available files and stop."""
    if job == "exposure":
        listings = stream_table(spark, data, "overdue_numbers")
        streaming_query = start_exposure(
            listings, read_table(spark, data, "call_edges"), store, every
        )
    elif job == "alerts":
        calls = stream_table(spark, data, "call_records")
        streaming_query = start_alerts(
            calls, inputs.load_overdue_watchlist(spark, data), store, every
        )
    else:
        start_query = {
            "new-calls": start_new_calls,
            "daily-volume": start_daily_volume,
            "bursts": start_bursts,
        }[job]
        streaming_query = start_query(
            stream_table(spark, data, "call_records"), store, every
        )
    streaming_query.awaitTermination()


@command
def trace(
    spark, data_or_dumps: str, first_number: str, second_number: str
) -> DataFrame:
    """List the calls between two numbers as reported by each side, ordered by start time."""
    pair = first_number, second_number
    if _has_table(spark, data_or_dumps, "call_records"):
        return trace_pair_calls(inputs.merged_calls(spark, data_or_dumps), pair)
    parsed_dumps = parse_dumps(read_lines(spark, data_or_dumps))
    with scratch_space(spark, "trace") as scratch:
        pair_dumps = scratch.save(parsed_dumps.filter(parsed_dumps[OWNER].isin(*pair)))
        merged_calls = merge_calls(calls_of(pair_dumps), filter_has_owner(pair_dumps))
        return materialize(trace_pair_calls(merged_calls, pair), "trace").orderBy(
            "dt", "file_phone"
        )


@command
def callers(spark, data_or_edges: str, number: str) -> DataFrame:
    """List everyone who called a number."""
    return edges_to(_load_edges(spark, data_or_edges), number)


@command
def block(spark, data_or_edges: str, prefix: str) -> DataFrame:
    """List the edges whose caller number starts with a prefix."""
    return edges_from_prefix(_load_edges(spark, data_or_edges), prefix)


@command
def query(spark, name: Literal[tuple(QUERIES)], data: str) -> DataFrame:
    """Run a predefined query."""
    return QUERIES[name](spark, data)


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a parsed command and show or save its result."""
    options = dict(vars(args))
    name, num_rows, save_path = (
        options.pop(key) for key in ("command", "show", "save")
    )
    result = COMMANDS[name](spark, **options)
    if result is not None and save_path:
        result.write.parquet(save_path)
    elif result is not None:
        result.show(num_rows, truncate=False)


def parse(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse a command and its arguments, defaulting to ``sys.argv``."""
    parser = argparse.ArgumentParser(prog="dialgraph", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            _add_argument(subparser, parameter)
        subparser.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="rows to print"
        )
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result as Parquet instead"
        )
    return parser.parse_args(argv)


def main() -> None:
    args = parse()
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("dialgraph").setLevel(logging.INFO)
    with get_session(f"dialgraph {args.command}") as spark:
        try:
            run(spark, args)
        except (FileExistsError, FileTooLarge, ListTooLong) as error:
            raise SystemExit(f"dialgraph: {error}") from None


def _create_single_number_df(spark: SparkSession, number: str) -> DataFrame:
    return spark.sql(f"SELECT :number AS {OWNER}", args={"number": number})


def _has_table(spark: SparkSession, path: str, name: str) -> bool:
    return Files(spark, path).exists(f"{path}/{name}.parquet")


def _load_edges(spark: SparkSession, path: str) -> DataFrame:
    if _has_table(spark, path, "call_edges"):
        return read_table(spark, path, "call_edges")
    return read_edges(spark, path)


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    annotation = parameter.annotation
    if get_origin(annotation) is Literal:
        kwargs = {
            "choices": get_args(annotation),
            "help": ", ".join(get_args(annotation)),
        }
    elif annotation is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    else:
        kwargs = {"type": (get_args(annotation) or [annotation])[0]}
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name, metavar=parameter.name.upper(), **kwargs)
    else:
        flag = "--" + parameter.name.replace("_", "-")
        parser.add_argument(flag, default=parameter.default, **kwargs)
