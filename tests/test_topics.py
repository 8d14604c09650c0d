from collections import Counter

import pytest
from pyspark.sql.functions import udf

from riskgrove.sources import topics
from riskgrove.sources.deliveries import DeliveryFolder
from riskgrove.sources.tables import local_table
from riskgrove.sources.topics import FolderTopic, KafkaTopic, Subscription, open_topic
from tests import made_up
from tests.comparison import assert_same_rows, to_tuples


def create_payloads_df(spark, count, tasks):
    df = spark.range(0, count, 1, tasks)
    return df.selectExpr("binary(string(id)) AS msg_key", "binary('{}') AS msg_value")


def assert_contiguous_offsets(messages_df, expected_count):
    positions = sorted(to_tuples(messages_df.select("partition_id", "msg_offset")))
    partition_sizes = Counter(partition for partition, _ in positions)
    assert positions == [
        (p, offset) for p, size in partition_sizes.items() for offset in range(size)
    ]
    assert len(positions) == expected_count


def test_open_topic_parses_uris():
    assert open_topic("s3a://bucket/inputs") == FolderTopic("s3a://bucket/inputs")
    assert open_topic("kafka://a:9092,b:9092/inputs") == KafkaTopic(
        "a:9092,b:9092", "inputs"
    )
    with pytest.raises(ValueError):
        open_topic("kafka://a:9092")


def test_folder_topic_keeps_offsets_contiguous_and_skips_duplicate_batches(
    spark, tmp_path
):
    topic = FolderTopic(str(tmp_path / "topic"))
    assert topic.read(spark).count() == 0
    batches = [
        (40, 2, "first"),
        (40, 2, "first"),
        (30, 7, None),
        (0, 1, None),
        (30, 1, None),
    ]
    appended_counts = [
        topic.append(create_payloads_df(spark, count, tasks), name)
        for count, tasks, name in batches
    ]
    assert appended_counts == [40, 0, 30, 0, 30]
    assert_contiguous_offsets(topic.read(spark), 100)
    key_partitions = set(to_tuples(topic.read(spark).select("msg_key", "partition_id")))
    assert (
        len(key_partitions) == 40
        and len({partition for _, partition in key_partitions}) > 4
    )


def test_small_and_large_batches_get_same_offsets(spark, tmp_path, monkeypatch):
    def publish(name):
        topic = FolderTopic(str(tmp_path / name))
        for count in (40, 0, 25):
            position_exprs = (
                "0L AS input_partition_id",
                "-bigint(string(msg_key)) AS input_offset",
            )
            assert (
                topic.append(
                    create_payloads_df(spark, count, 1).selectExpr("*", *position_exprs)
                )
                == count
            )
        positions_df = topic.read(spark).select("partition_id", "msg_offset", "msg_key")
        return sorted(to_tuples(positions_df)), sorted(
            to_tuples(topic.end_offsets(spark))
        )

    small_result = publish("small")
    monkeypatch.setattr(topics, "is_small", lambda df: False)
    assert publish("large") == small_result
    mixed_topic = FolderTopic(str(tmp_path / "small"))
    mixed_topic.append(create_payloads_df(spark, 35, tasks=7))
    assert_contiguous_offsets(mixed_topic.read(spark), 100)


def test_append_keeps_partition_count_without_reading_existing_messages(
    spark, tmp_path
):
    FolderTopic(str(tmp_path), partitions=1).append(
        create_payloads_df(spark, 5, tasks=1)
    )
    (existing_file,) = tmp_path.rglob("*.parquet")
    contents = existing_file.read_bytes()
    existing_file.write_bytes(b"made unreadable for the test")
    FolderTopic(str(tmp_path)).append(create_payloads_df(spark, 3, tasks=2))
    existing_file.write_bytes(contents)
    assert_contiguous_offsets(
        FolderTopic(str(tmp_path)).read(spark).filter("partition_id = 0"), 8
    )


def test_copying_messages_reads_source_once(spark, tmp_path):
    messages = [made_up.make_message(4, None, None)] * 2 + [
        made_up.make_message(9, "k", "", partition=11)
    ]
    made_up.publish_messages(tmp_path / "source", messages)
    rows_read = spark.sparkContext.accumulator(0)

    @udf("boolean")
    def count_read(_):
        rows_read.add(1)
        return True

    source = FolderTopic(str(tmp_path / "source"))
    target = FolderTopic(str(tmp_path / "copy"))
    assert target.append(source.read(spark).filter(count_read("msg_offset"))) == 3
    assert rows_read.value == 3
    assert target.append(source.read(spark).limit(0)) == 0
    assert sorted(to_tuples(target.end_offsets(spark))) == [(0, 5), (11, 10)]
    assert_same_rows(target.read(spark), source.read(spark))


def test_append_uses_next_offsets_after_concurrent_write(spark, tmp_path, monkeypatch):
    topic = FolderTopic(str(tmp_path))
    original_publish = DeliveryFolder.publish

    def publish_after_concurrent_write(*args):
        monkeypatch.undo()
        topic.append(create_payloads_df(spark, 10, tasks=1))
        return original_publish(*args)

    monkeypatch.setattr(DeliveryFolder, "publish", publish_after_concurrent_write)
    assert topic.append(create_payloads_df(spark, 20, tasks=2)) == 20
    assert_contiguous_offsets(topic.read(spark), 30)


def test_kafka_defaults_to_earliest_offsets_and_fails_on_data_loss(spark):
    options = KafkaTopic("broker:9092", "inputs").stream_options(spark)
    assert (options["startingOffsets"], options["failOnDataLoss"]) == (
        "earliest",
        "true",
    )


def test_subscription_maps_to_kafka_options(spark):
    subscription = Subscription(from_latest=True, tolerate_loss=True, batch_limit=500)
    topic = KafkaTopic("broker:9092", "inputs", subscription)
    assert topic.stream_options(spark) == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "inputs",
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
        "maxOffsetsPerTrigger": "500",
        "minPartitions": str(spark.sparkContext.defaultParallelism),
    }
    assert topic.write_options() == {
        "kafka.bootstrap.servers": "broker:9092",
        "topic": "inputs",
    }


def test_kafka_records_convert_to_folder_topic_message_format(spark):
    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    messages_df = KafkaTopic.as_messages(
        local_table(spark, schema, [(b"k", b"{}", 3, 7, made_up.START_TIME)])
    )
    expected_df = made_up.create_df(
        spark, "record_messages", [made_up.make_message(7, "k", "{}", 3, 0)]
    )
    assert (messages_df.dtypes, to_tuples(messages_df)) == (
        expected_df.dtypes,
        to_tuples(expected_df),
    )
