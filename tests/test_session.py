"""Tests for reusing an existing SparkSession, such as one in a notebook."""

from dialgraph.algorithms.pagerank import pagerank
from dialgraph.session import create_isolated_session
from dialgraph.sources.store import Store
from tests.support import assert_rows, make_df


def simulate_reused_session(spark, conf: dict[str, str]):
    """Simulate a session reused by ``getOrCreate``, which sets even non-modifiable configs."""
    session = spark.newSession()
    for name, value in conf.items():
        session._jsparkSession.sessionState().conf().setConfString(name, value)
    return session


def test_isolated_session_inherits_modifiable_configs(spark, tmp_path):
    static_conf = {
        "spark.checkpoint.dir": str(tmp_path),
        "spark.sql.warehouse.dir": str(tmp_path),
    }
    runtime_conf = {
        "spark.sql.session.timeZone": "Asia/Shanghai",
        "fs.example.region": "north",
    }
    session = simulate_reused_session(spark, static_conf | runtime_conf)
    isolated = create_isolated_session(session, {"spark.sql.shuffle.partitions": "3"})
    assert {name: isolated.conf.get(name) for name in runtime_conf} == runtime_conf
    assert isolated.conf.get("spark.sql.shuffle.partitions") == "3"
    assert session.conf.get("spark.sql.shuffle.partitions") == "8"


def test_pagerank_runs_when_checkpoint_dir_is_set_after_startup(spark, tmp_path):
    session = simulate_reused_session(
        spark, {"spark.checkpoint.dir": str(tmp_path / "shared")}
    )
    weights = make_df(
        session, "src STRING, dst STRING, w1 DOUBLE", [("a", "b", 1), ("b", "a", 1)]
    )
    scores = pagerank(weights, Store(session, str(tmp_path / "store")), "w1", None, 2)
    assert_rows(scores, [("a", 0.5), ("b", 0.5)])
