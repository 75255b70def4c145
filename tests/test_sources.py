"""Test message decoding and logger file parsing. The malformed input here is synthetic."""

import json
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from loamwatch.schemas import PH, READING_COLUMNS, SOIL_TEMP
from loamwatch.sources import logger_files
from loamwatch.sources.messages import (
    filter_valid_readings,
    to_messages,
    decode,
    rejected,
)
from loamwatch.sources.streams import KafkaSource, from_kafka_records
from loamwatch.sources.tables import load, table_path
from tests.builders import START_TIME, archive, as_sent, reading, table, values
from tests.comparison import assert_same_rows

SAMPLE_TIMESTAMP = "2025-08-18T06:30:00"
CSV_HEADER = "timestamp,date,time,season,day_period,a,b,c,d,e,f,g,h,location"
CALENDAR_VALUES = f"{SAMPLE_TIMESTAMP},2025-08-18,06:30:00,summer,morning"


def decoded(spark, payloads):
    rows = [{"received_at": START_TIME, "payload": payload} for payload in payloads]
    return decode(table(spark, "sensor_messages", rows))


def make_files_df(spark, *contents: str):
    files_df = table(
        spark, "csv_exports", [{"content": content} for content in contents]
    )
    return files_df.drop("file_name")


def test_every_message_is_accepted_or_rejected_with_reason(spark):
    valid_json = json.dumps({"timestamp": SAMPLE_TIMESTAMP})
    cases = {
        valid_json: None,
        f"\n {valid_json}\n": None,
        None: "not_an_object",
        "": "not_an_object",
        f"[{valid_json}]": "not_an_object",
        valid_json[:-1]: "not_an_object",
        f"{valid_json} x": "not_an_object",
        f"{valid_json},{valid_json}": "not_an_object",
        valid_json.replace('"', "'"): "not_an_object",
        f'{valid_json}],"x":[1': "not_an_object",
        f'{valid_json}],"closed":true}}': "not_an_object",
        f'{valid_json},{{"_end":1}}]': "not_an_object",
        f'{valid_json},{{"x":[1': "not_an_object",
        f"{valid_json}]": "not_an_object",
        "null": "not_an_object",
        "{}": "no_timestamp",
        '{"timestamp": null}': "no_timestamp",
        f'{{"nested": {valid_json}}}': "no_timestamp",
    }
    invalid_timestamps = [
        "2025-02-29T00:00:00",
        "2025-08-18T24:00:00",
        "2025-08-18T23:59:60",
    ]
    for timestamp in (
        "",
        5,
        [],
        f"{SAMPLE_TIMESTAMP}Z",
        f" {SAMPLE_TIMESTAMP}",
        *invalid_timestamps,
    ):
        cases[json.dumps({"timestamp": timestamp})] = "bad_timestamp"
    messages = decoded(spark, cases)
    assert dict(values(messages, "payload", "reason")) == cases
    assert values(filter_valid_readings(messages), "message_id") == [1, 2]
    assert rejected(messages).count() == len(cases) - 2


def test_type_mismatch_nulls_only_affected_field(spark):
    payload = {
        SOIL_TEMP: "23.5",
        "is_error": 1,
        "daytime": {"a": [1]},
        PH: 7,
        "timestamp": SAMPLE_TIMESTAMP,
    }
    message = decoded(spark, [json.dumps(payload)])
    assert values(message, SOIL_TEMP, "is_error", "daytime", PH, "event_ts") == [
        (None, None, None, 7.0, datetime(2025, 8, 18, 6, 30))
    ]


def test_json_like_strings_are_preserved(spark):
    strings = ["42", "-1.5e3", "true", "[1]", '{"a":1}', '"quoted"', "", "Café"]
    non_strings = [42, -1.5e3, True, [1], {"a": 1}, None]
    payloads = [
        json.dumps({"timestamp": SAMPLE_TIMESTAMP, "location": value})
        for value in strings + non_strings
    ]
    assert (
        values(decoded(spark, payloads), "location", by="message_id")
        == strings + [None] * 6
    )


def test_duplicate_json_keys_do_not_drop_fields_or_files(spark):
    payload = f'{{"x":1,"x":2,"timestamp":"{SAMPLE_TIMESTAMP}","location":"12","season":12,"is_error":true}}'
    file_readings = logger_files.parse_json_contents(
        make_files_df(spark, f"[{payload}]")
    ).readings
    for readings in (decoded(spark, [payload]), file_readings):
        assert values(readings, "location", "season", "is_error") == [
            ("12", None, True)
        ]


def test_kafka_source_starts_at_earliest_offset_unless_overridden():
    assert KafkaSource("broker.invalid", "readings").reader_options() == {
        "kafka.bootstrap.servers": "broker.invalid",
        "subscribe": "readings",
        "startingOffsets": "earliest",
    }
    source = KafkaSource("broker.invalid", "readings", {"startingOffsets": "latest"})
    assert source.reader_options()["startingOffsets"] == "latest"


def test_archived_readings_round_trip_through_messages(spark):
    readings = archive(
        spark, [reading(0.0123456, 'a,"b" '), reading(1, None, None, temp=None)]
    )
    round_tripped = decode(to_messages(readings)).withColumnRenamed(
        "message_id", "reading_id"
    )
    assert_same_rows(readings, round_tripped)


def test_kafka_message_ids_are_unique_across_partitions(spark):
    records = spark.sql(
        """SELECT id AS partition, 7L AS offset, timestamp_seconds(60) AS timestamp,
        encode('é', 'UTF-8') AS value FROM range(2)"""
    )
    messages = from_kafka_records(records)
    assert len(set(values(messages, "message_id"))) == 2
    assert values(messages, "received_at", "payload")[0] == (
        datetime(1970, 1, 1, 0, 1),
        "é",
    )


def test_csv_schema_is_selected_by_field_count(spark, tmp_path):
    legacy_line = f'{CALENDAR_VALUES},20.5,n/a,nan,ERR,7,1,2,3," a,""b"" "'
    current_line = f"{CALENDAR_VALUES},True,False,1e1,,3,4,6.5,1,2,3,north"
    short_line = current_line.rpartition(",")[0]
    long_line = f"{current_line},more"
    content = "\r\n".join(
        [CSV_HEADER, legacy_line, "", current_line, short_line, long_line]
    )
    parsed = logger_files.parse_csv_contents(
        make_files_df(spark, content, "", CSV_HEADER)
    )
    readings = parsed.quarantine(str(tmp_path))
    assert values(readings, SOIL_TEMP, PH, "daytime", "is_error", "location") == [
        (10.0, 6.5, True, False, "north"),
        (20.5, 7.0, None, None, ' a,"b" '),
    ]
    assert values(spark.read.parquet(str(tmp_path)), "broken_text") == [
        short_line,
        long_line,
    ]


def test_inferred_types_expose_shifted_columns(spark):
    content = f"stamp,day,number,flag,unused\n{SAMPLE_TIMESTAMP},2025-08-18,1.5,True\n{SAMPLE_TIMESTAMP},,True,False,,9"
    inferred_types = logger_files.infer_csv_types(make_files_df(spark, content, ""))
    assert values(
        inferred_types, "inferred_type", "value_count", by="column_position"
    ) == [
        ("timestamp", 2),
        ("date", 1),
        ("string", 2),
        ("boolean", 2),
        ("string", 0),
    ]


def test_malformed_json_file_is_rejected_entirely(spark):
    record = as_sent(reading(0)) | {SOIL_TEMP: "21.5"}
    valid_json = json.dumps(
        [record, 3, json.dumps(record), None, as_sent(reading(1))], indent=2
    )
    with_trailing_data = [
        f'{valid_json}],"x":[1',
        f"{valid_json},[1]]",
        f"{valid_json},{valid_json}",
    ]
    files_df = make_files_df(
        spark, valid_json, valid_json[:-1], "[]", "{}", "", *with_trailing_data
    )
    parsed = logger_files.parse_json_contents(files_df)
    assert values(parsed.readings, "run_id", SOIL_TEMP) == [(1, 20.0), (1, 21.5)]
    assert values(parsed.broken, "run_id") == [2, 4, 5, 6, 7, 8]


@pytest.mark.parametrize(
    ("name", "parse_contents", "read_folder"),
    [
        ("csv_exports", logger_files.parse_csv_contents, logger_files.read_csv_folder),
        (
            "json_exports",
            logger_files.parse_json_contents,
            logger_files.read_json_folder,
        ),
    ],
)
def test_folder_reader_matches_parsed_table_contents(
    spark, awkward_dir, tmp_path, name, parse_contents, read_folder
):
    for file in pq.read_table(table_path(awkward_dir, name)).to_pylist():
        path = tmp_path / f"run {file['run_id']}.{name.removesuffix('_exports')}"
        path.write_bytes(file["content"].encode())
    folder_readings = read_folder(spark, str(tmp_path)).readings
    table_readings = parse_contents(load(spark, awkward_dir, name)).readings
    assert_same_rows(folder_readings.select(*READING_COLUMNS), table_readings)
    assert folder_readings.count() == table_readings.count()
