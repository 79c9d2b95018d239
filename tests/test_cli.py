"""End-to-end tests that run jobs in sequence through the CLI."""

import json

import pytest

from recfunnel.cli import main
from recfunnel.queries import catalog, events, features
from recfunnel.schemas import TABLE_SCHEMAS
from recfunnel.sources.tables import table_path
from recfunnel.sources.versioned import VersionedTable
from tests.support import collect_sorted_rows

INTERACTION_ARGS = (
    "--events {user_events} --profiles {user_profiles} --catalog {catalog_updates}"
)


@pytest.fixture
def run(spark, rough_folder, tmp_path):
    """Return a CLI runner that expands ``{out}`` to ``tmp_path`` and table-name placeholders to table paths."""
    paths = {name: table_path(rough_folder, name) for name in TABLE_SCHEMAS}
    return lambda *args: main(" ".join(args).format(out=tmp_path, **paths).split())


def test_index_jobs(spark, rough_folder, run, capsys):
    run("load-index --item-vectors {item_vectors} --index {out}/index")
    update_args = (
        "--catalog {catalog_updates} --towers {tower_weights} --index {out}/index"
    )
    run("ingest-items --run-no 2", update_args)
    run("stream-index --checkpoints {out}/checkpoints --until-caught-up", update_args)
    run("index-size --index {out}/index")
    health = catalog.index_health(spark, rough_folder).first()
    assert int(capsys.readouterr().out) == health.indexed_items + health.missing_items


def test_retraining_jobs(spark, tmp_path, run):
    run(
        "continue-towers --towers {tower_weights} --cutoff 2025-06-12 --epochs 1 --output {out}/towers",
        INTERACTION_ARGS,
    )
    feature_args = "--user-features {user_features} --item-features {item_features}"
    run(
        "daily-refresh --now 2025-06-15T02:00+02:00 --retry-minutes 0 --output {out}",
        feature_args,
        INTERACTION_ARGS,
    )
    assert (tmp_path / "towers" / "_SUCCESS").exists()
    assert (
        len(list(tmp_path.glob("run=20250615T000000Z/ranking/*/ranker/_SUCCESS"))) == 1
    )

    serving_args = (
        "--requests {recommend_requests} --profiles {user_profiles} --now 2025-06-15"
    )
    (candidates_dir,), (online_dir,) = tmp_path.glob(
        "run=*/candidates/commit=*"
    ), tmp_path.glob("run=*/*/*/online_features")
    run(
        "answer-from-refresh --refresh {out} --events {user_events} --output {out}/first",
        serving_args,
    )
    model_args = f"--online {online_dir} --towers {candidates_dir}/towers --index {candidates_dir}/item_index"
    run("answer-online --output {out}/second", model_args, serving_args)
    refresh_df, online_df = (
        VersionedTable(spark, f"{tmp_path}/{name}/responses").read()
        for name in ("first", "second")
    )
    assert (
        collect_sorted_rows(refresh_df.drop("recommendations"))
        == collect_sorted_rows(online_df.drop("recommendations"))
        != []
    )
