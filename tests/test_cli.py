"""Test that the CLI runs jobs with the given input and output paths."""

import shlex
from types import SimpleNamespace

import pytest

from feedgauge import cli, runtime
from tests.support import read_rows


@pytest.fixture
def run(spark, small_dir, tmp_path):
    """Return a CLI runner that expands ``IN/`` to the sample tables and ``OUT/`` to a temp dir."""

    def run_command(command):
        args = shlex.split(command)
        cli.main(
            [
                arg.replace("IN/", f"{small_dir}/").replace("OUT/", f"{tmp_path}/")
                for arg in args
            ]
        )

    return run_command


def test_saved_models_score_and_label_all_posts(spark, run, small_dir, tmp_path):
    run("transform --posts IN/posts.parquet --output OUT/enriched")
    run("learn-virality --enriched OUT/enriched --output OUT/virality")
    run("learn-themes --posts IN/posts.parquet --output OUT/themes")
    run(
        "score-virality --posts IN/posts.parquet --model OUT/virality/model --output OUT/scores"
    )
    run(
        "predict-themes --posts IN/posts.parquet --model OUT/themes/model --output OUT/labels"
    )
    for output in ("scores", "labels"):
        non_null_df = spark.read.parquet(f"{tmp_path}/{output}").dropna()
        assert non_null_df.count() == len(read_rows(small_dir, "posts"))


def test_query_prints_or_saves_result(spark, run, tmp_path, capsys):
    run("query post_counts --tables IN/")
    assert "nbre_viraux" in capsys.readouterr().out
    run("query post_counts --tables IN/ --output OUT/counts")
    assert spark.read.parquet(f"{tmp_path}/counts").count() == 1


@pytest.mark.parametrize("command", [*cli.BATCH_JOBS, *cli.STREAMING_JOBS, "query"])
def test_exits_when_required_arguments_are_missing(command, capsys):
    with pytest.raises(SystemExit):
        cli.main([command])
    assert "required" in capsys.readouterr().err


def test_cluster_requires_checkpoint_dir():
    stub_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.prepare_shared_dir(SimpleNamespace(sparkContext=stub_context, conf={}))
