import pytest

from roadstats.jobs import detection
from roadstats.operators import frames as fr
from roadstats.sources.buckets import read_bucketed, write_bucketed
from roadstats.sources.tables import Tables


@pytest.fixture
def no_broadcasts(spark):
    """As with tables too large to send to every executor."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def steps_to_join(df) -> list[str]:
    """What happens to the frames' pixels before they meet the lights, from the plan."""
    lines = df._jdf.queryExecution().executedPlan().toString().split("\n")
    depth = lambda line: len(line) - len(line.lstrip(" :+-*()0123456789"))
    at = next(i for i, line in enumerate(lines) if "FileScan" in line and "data#" in line.split("]")[0])
    above, steps = depth(lines[at]), []
    for line in reversed(lines[:at]):
        if depth(line) < above:
            above = depth(line)
            steps.append(line.strip(" :+-*").split(" ")[0].split("(")[0])
            if "Join" in line:
                return steps
    return steps


def test_pixels_of_stored_frames_are_not_shuffled(spark, data_root, scratch, no_broadcasts):
    plain = Tables(spark, f"{data_root}/sf0.01").frames()
    objects = detection.saved_objects(spark, f"{data_root}/sf0.01")
    assert read_bucketed(spark, scratch) is None
    write_bucketed(plain, f"{scratch}/frames.buckets", "image_id", 8)
    stored = Tables(spark, scratch).frames()
    assert stored.schema == plain.schema and stored.count() == plain.count()
    for colors in (fr.sample_box_colors, fr.first_red_lights):
        assert "Exchange" in steps_to_join(colors(objects, plain))
        assert "Exchange" not in steps_to_join(colors(objects, stored))
        assert sorted(map(tuple, colors(objects, stored).collect())) == sorted(map(tuple, colors(objects, plain).collect()))
