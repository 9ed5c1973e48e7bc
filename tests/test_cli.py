"""End-to-end tests for each CLI command, from raw input to output."""

import json
import os
from pathlib import Path

import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from gaugeworks.cli import COMMANDS, main
from gaugeworks.learning.fitting import load_model, predict
from gaugeworks.streaming.ingest import read_latest_snapshot
from tests.comparison import assert_rows_equal, read_output_lines
from tests.odd_rows import make_counter_file, make_usage_block


@pytest.fixture
def command(spark, tmp_path):
    """Return a helper that writes input files, runs a CLI command on them, and returns the output directory."""

    def run_command(arguments: str, *contents: str, extra_args: tuple = ()):
        (tmp_path / "in").mkdir()
        paths = [tmp_path / "in" / f"{index}.txt" for index in range(len(contents))]
        for path, content in zip(paths, contents):
            path.write_text(content)
        streaming_args = [
            "--source",
            tmp_path / "in",
            "--checkpoint",
            tmp_path / "checkpoint",
        ]
        source_args = (
            streaming_args
            if "--once" in arguments
            else ["--input", *paths] if paths else []
        )
        main(
            [
                *arguments.split(),
                *map(str, [*extra_args, *source_args, "--output", tmp_path / "out"]),
            ],
            spark,
        )
        return tmp_path / "out"

    return run_command


def _rows(output_dir, pattern: str = ".") -> list[tuple]:
    pdf = pd.read_parquet(
        next(output_dir.glob(pattern)) if pattern != "." else output_dir
    )
    return list(
        pdf.select_dtypes(exclude=["datetime", "datetimetz"]).itertuples(index=False)
    )


@pytest.mark.parametrize("name", COMMANDS)
def test_every_command_prints_help(capsys, name):
    with pytest.raises(SystemExit, match="0"):
        main([name, "--help"])
    assert f"usage: gaugeworks {name}" in capsys.readouterr().out


def test_run(command, tables):
    assert (
        len(_rows(command("run kernel_density", extra_args=("--tables", tables)))) == 3
    )


def test_run_with_options(command, tables):
    rows = _rows(
        command(
            "run kernel_density --set points=[7] bandwidth=0.5",
            extra_args=("--tables", tables),
        )
    )
    assert [row.x for row in rows] == [7]


def test_run_rejects_unknown_job_options(command, tables):
    with pytest.raises(SystemExit, match="no option colour"):
        command("run kernel_density --set colour=red", extra_args=("--tables", tables))


def test_streaming_job_resumes_from_saved_state(spark, tables, tmp_path):
    for _ in range(2):
        main(
            [
                "run",
                "stream_message_counts",
                "--tables",
                tables,
                "--state",
                str(tmp_path),
            ],
            spark,
        )
    assert len(list((tmp_path / "output").iterdir())) == 1


def test_watch_counters(spark, command):
    table_path = command(
        "watch-counters --once",
        make_counter_file(make_usage_block('<r p="2">37</r>')),
        "<cut",
    )
    assert [
        row.file_sys_usage
        for row in read_latest_snapshot(spark, str(table_path)).collect()
    ] == [37.0]


def test_correction_with_same_mtime_overwrites_previous_value(spark, tmp_path):
    (tmp_path / "in").mkdir()
    path_args = [
        f"--source={tmp_path}/in",
        f"--checkpoint={tmp_path}/checkpoint",
        f"--output={tmp_path}/out",
    ]
    for batch in ({"b": 1, "c": 2}, {"a": 3}):
        for name, usage in batch.items():
            (tmp_path / "in" / name).write_text(
                make_counter_file(make_usage_block(f'<r p="2">{usage}</r>'))
            )
            os.utime(tmp_path / "in" / name, (10**9, 10**9))
        main(["watch-counters", "--once", *path_args], spark)
        assert [
            row.file_sys_usage
            for row in read_latest_snapshot(spark, f"{tmp_path}/out").collect()
        ] == [usage]


def test_extract_airports(command):
    assert read_output_lines(
        command(
            "extract-airports", '1,"A, B","C","United States",,,1,2,3,4,"E","Z"\nbad'
        )
    ) == ["A, B, C"]


def test_sample_logs(command):
    assert (
        150
        < len(
            read_output_lines(command("sample-logs", "a\tb\n" * 1000, "c\td\n" * 1000))
        )
        < 250
    )


def test_same_hosts(command):
    assert read_output_lines(
        command("same-hosts --single-file", "a\t1\nb\t2", "b\t3\nc\t4")
    ) == ["b"]


def test_word_count(command):
    assert_rows_equal(
        _rows(command("word-count", "b a", "b")), [("b", 2, 1), ("a", 1, 2)]
    )


@pytest.mark.parametrize(
    ("by", "expected"),
    [
        ("location", [("Y", 1.0, 1), ("X", 3.0, 2)]),
        ("bedrooms", [(2, 3, 60.0, 20.0, 1)]),
    ],
)
def test_house_prices(command, by, expected):
    listings = "MLS,Location,Price,Bedrooms,Price SQ Ft\n1,X,10.0,2,2\n2,X,20.0,2,4\n3,Y,30.0,2,1"
    assert_rows_equal(_rows(command(f"house-prices --by {by}", listings)), expected)


@pytest.mark.parametrize(
    ("flag", "expected"), [("", ["1\t0.15", "2\t1.0"]), ("--linked-only", ["2\t1.0"])]
)
def test_pagerank(command, flag, expected):
    assert (
        read_output_lines(command(f"pagerank --iterations 1 {flag}", "1 2")) == expected
    )


def test_classify_text(command, make_tables):
    documents = [{"doc_id": n, "text": ["poor", "fine"][n % 2]} for n in range(20)]
    tables_dir = make_tables(
        documents=documents, labels=[{"doc_id": n, "quality": n % 2} for n in range(16)]
    )
    input_args = (
        "--input",
        f"{tables_dir}/documents.parquet",
        "--labels",
        f"{tables_dir}/labels.parquet",
    )
    rows = _rows(command("classify-text", extra_args=input_args))
    assert_rows_equal(
        [(row.doc_id, row.prediction) for row in rows], [(n, n % 2) for n in range(20)]
    )


def test_predict_ratings(command, tmp_path):
    lines = "\n".join(
        f"{user}::{movie}::3::0" for user in range(4) for movie in range(4)
    )
    assert (
        len(
            _rows(
                command(
                    "predict-ratings --set rank=2",
                    lines,
                    extra_args=("--model", tmp_path / "model"),
                )
            )
        )
        == 16
    )


def test_predict_likes(command):
    lines = "\n".join(
        f"{user}::{movie}::{5 if movie < 3 else 1}::0"
        for user in range(9)
        for movie in range(6)
    )
    rows = _rows(command("predict-likes --set rank=1 iterations=3 penalty=0.01", lines))
    assert len(rows) == 54 and all((row.score > 0.1) == row.liked for row in rows)


def test_train_classifier_on_signed_labels(spark, frame, reports, tmp_path):
    (tmp_path / "points").write_text("\n".join(["-1 1:1", "1 3:2.5"] * 20 + ["junk"]))
    main(
        [
            "train",
            "tree-classifier",
            "--input",
            f"{tmp_path}/points",
            "--model",
            f"{tmp_path}/model",
        ],
        spark,
    )
    assert reports["vector_lines"] == [{"n_usable": 40, "n_unusable": 1, "width": 3}]
    assert reports["trained_model"][0]["test"] == {"accuracy": 1.0}
    unlabelled_df = frame("features array<double>", [1.0, 0.0, 0.0])
    assert (
        predict(load_model(spark, PipelineModel, f"{tmp_path}/model"), unlabelled_df)
        .first()
        .prediction
        == -1
    )


def test_train_regressor_with_params_and_test_input(spark, reports, tmp_path):
    (tmp_path / "train").write_text("2,1\n4,2\n6,3\n8,4 4")
    (tmp_path / "test").write_text("23,10")
    path_args = f"--input {tmp_path}/train --test-input {tmp_path}/test --model {tmp_path}/model"
    main(
        f"train linear --layout comma --set fitIntercept=false {path_args}".split(),
        spark,
    )
    assert reports["trained_model"][0]["test"]["rmse"] == pytest.approx(3)


def test_cluster(command, reports, tmp_path):
    rows = _rows(
        command(
            "cluster -k 2",
            "0 0\n0 2\n9 9\n9 11",
            extra_args=("--model", tmp_path / "model"),
        )
    )
    assert reports["kmeans"][0]["cost"] == pytest.approx(4)
    assert len({(row.features["values"][0], row.cluster) for row in rows}) == 2


@pytest.mark.parametrize(
    ("analysis", "column", "expected"),
    [
        ("summary", "mean", [0, 0]),
        ("correlations", "correlation", [1]),
        ("correlations --layout spaces", "slot_a", [-1]),
        ("cosines", "cosine", [1]),
        ("pca -k 1", "projection", [-5, 5]),
        ("svd", "projection", [-(0.5**0.5), 0.5**0.5]),
    ],
)
def test_analyse_vectors(command, analysis, column, expected):
    result = pd.read_parquet(command(f"analyse-vectors {analysis}", "3 4\n-3 -4"))
    assert sorted(result[column].explode()) == pytest.approx(expected)


def test_sparse_vector_summary_includes_implicit_zeros(command):
    rows = _rows(command("analyse-vectors summary --layout libsvm", "0 1:4\n1 2:6"))
    assert_rows_equal([(row.slot, row.mean) for row in rows], [(0, 2.0), (1, 3.0)])


def test_mine_baskets(command):
    rules = _rows(
        command("mine-baskets --min-support 0.5", "tea milk\nmilk tea tea\nmilk"),
        "rules",
    )
    assert [(list(rule.antecedent), rule.consequent) for rule in rules] == [
        (["tea"], "milk")
    ]


def test_topics(command):
    output_dir = command(
        "topics -k 2 --iterations 2 --stop-words cod", "the oak elm\ncod eel eel"
    )
    assert {row.term for row in _rows(output_dir, "terms")} == {"oak", "elm", "eel"}
    assert {row.id for row in _rows(output_dir, "mixtures")} == {
        row.id for row in _rows(output_dir, "documents")
    }


def test_graph(command):
    assert_rows_equal(
        _rows(command("graph triangles", "1 2\n2 3\n3 1\n3 4")),
        [(1, 1), (2, 1), (3, 1), (4, 0)],
    )


def test_access_log(command):
    # The log line is synthetic test data.
    line = '10.0.0.1 - al [01/Jul/2024:00:00:00 +0000] "GET /" 200 7 "r" "a"\n'
    assert_rows_equal(
        _rows(command("access-log", line * 2)), [("10.0.0.1", "al", "GET /", 2, 14)]
    )


def test_ab_test(command):
    (result,) = _rows(
        command("ab-test --once", "true,9\ntrue,10\nfalse,1\nfalse,2\njunk"), "*/*/rows"
    )
    assert (result.n_control, result.n_treated, result.is_stop) == (2, 2, True)


def test_score_online_uses_model_from_learn_online(spark, command, tmp_path):
    model_dir = command(
        "learn-online linear --width 2 --once", "(2,[1,0])\n(3,[0,1])\n(9,[1])"
    )
    path_args = f"--source {tmp_path}/in --checkpoint {tmp_path}/scoring --output {tmp_path}/scores --model {model_dir}"
    main(f"score-online linear --width 2 --once {path_args}".split(), spark)
    assert sorted(
        row.prediction for row in _rows(tmp_path / "scores", "*/*/rows")
    ) == pytest.approx([2, 3])


def test_stream_sql(command):
    output_dir = command(
        "stream-sql --once", "b a", extra_args=("SELECT max(word) AS last FROM words",)
    )
    assert_rows_equal(_rows(output_dir, "*/*/rows"), [("b",)])


def test_stream_words(command):
    assert_rows_equal(
        _rows(command("stream-words --once --count unblocked", "a x x"), "*/*/counts"),
        [("x", 2)],
    )


def test_watch_clicks(command):
    assert_rows_equal(
        _rows(
            command("watch-clicks page-counts --once", "/a\t200\t1\t7\n/a\t404\t1\t8"),
            "*/*/rows",
        ),
        [("/a", 2)],
    )
