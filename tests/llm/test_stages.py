import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import concat, lit, raise_error

from stopwise.llm.stages import run_stages
from stopwise.session import materialize
from tests.llm.made_up import write_corpus


@pytest.fixture
def calls() -> list[str]:
    return []


@pytest.fixture
def stages(calls):
    """Return two stages that each materialize an intermediate table and append their name to the text."""

    def make_append_stage(name: str):
        def stage(spark, docs, data_dir):
            calls.append(name)
            return materialize(docs, "draft").withColumn(
                "text", concat("text", lit(name))
            )

        return name, stage

    return [make_append_stage("b"), make_append_stage("c")]


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, stages, calls):
    def failing_stage(spark, docs, data_dir):
        return docs.withColumn("text", raise_error("cluster lost").cast("string"))

    dirs = write_corpus(tmp_path, documents=[(1, "a")]), str(tmp_path / "work")
    with pytest.raises(PySparkException, match="cluster lost"):
        run_stages(spark, [stages[0], ("c", failing_stage)], *dirs)
    for _ in range(2):
        assert [row.text for row in run_stages(spark, stages, *dirs).collect()] == [
            "abc"
        ]
    assert calls == ["b", "c"]


def test_stage_reruns_when_input_changes(spark, tmp_path_factory, stages, calls):
    work_dir = tmp_path_factory.mktemp("work")
    for text in "xy":
        data_dir = write_corpus(tmp_path_factory.mktemp(text), documents=[(1, text)])
        assert (
            run_stages(spark, stages, data_dir, str(work_dir)).first().text
            == f"{text}bc"
        )
    for completion_marker in work_dir.glob("receipts/b-*"):
        completion_marker.unlink()
    assert run_stages(spark, stages, data_dir, str(work_dir)).first().text == "ybc"
    assert calls == ["b", "c"] * 3


def test_stage_cleans_up_intermediate_tables(spark, tmp_path, monkeypatch, stages):
    monkeypatch.setattr(
        "stopwise.session.shared_folder", lambda _: str(tmp_path / "shared")
    )
    run_stages(spark, stages, write_corpus(tmp_path, documents=[(1, "a")]))
    tables = {
        file.parent.name.partition("-")[0]
        for file in tmp_path.glob("shared/**/*.parquet")
    }
    assert tables == {"b", "c"}
