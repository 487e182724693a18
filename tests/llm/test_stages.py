import pytest

from rowmint import RowmintError
from rowmint.llm.stages import resume_stages, run_stages


def make_filter_stage(condition, calls):
    def stage(spark, docs, data_dir):
        calls.append(condition)
        return docs.filter(condition)

    return stage


def collect_ids(results):
    return [sorted(row.id for row in df.collect()) for df in results]


def test_each_stage_receives_previous_stage_output(spark, tmp_path):
    stages = [
        ("even", make_filter_stage("id % 2 = 0", [])),
        ("large", make_filter_stage("id > 2", [])),
        ("none", make_filter_stage("id > 9", [])),
    ]
    expected = [[0, 2, 4, 6], [4, 6], []]
    assert collect_ids(run_stages(spark.range(7), stages, "tables")) == expected
    assert (
        collect_ids(
            resume_stages(spark.range(7), stages, "tables", str(tmp_path / "state [1]"))
        )
        == expected
    )


def test_resumes_from_failed_stage_after_write_error(spark, tmp_path):
    calls, docs = [], spark.range(7)
    even_stage = ("even", make_filter_stage("id % 2 = 0", calls))
    with pytest.raises(Exception, match="out of order"):
        resume_stages(
            docs,
            [
                even_stage,
                (
                    "large",
                    make_filter_stage("id < 6 OR raise_error('out of order')", []),
                ),
            ],
            "t",
            str(tmp_path),
        )

    stages = [even_stage, ("large", make_filter_stage("id > 2", calls))]
    for _ in range(2):
        assert collect_ids(resume_stages(docs, stages, "t", str(tmp_path))) == [
            [0, 2, 4, 6],
            [4, 6],
        ]
    assert calls == ["id % 2 = 0", "id > 2"]


@pytest.mark.parametrize(
    "name, tables", [("even", "other-tables"), ("other-stage", "tables")]
)
def test_rejects_checkpoint_from_different_job(spark, tmp_path, name, tables):
    stage = make_filter_stage("id % 2 = 0", [])
    resume_stages(spark.range(3), [("even", stage)], "tables", str(tmp_path))
    with pytest.raises(RowmintError, match="other-"):
        resume_stages(spark.range(3), [(name, stage)], tables, str(tmp_path))
