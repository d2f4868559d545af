from sessionlake.operators import cleaning, sessions
from sessionlake.schemas import EVENT_COLUMNS, SESSION_COLUMNS
from sessionlake.sources.outputs import read_sessions
from sessionlake.streaming.file_sessions import run_until_caught_up, start_session_stream
from tests.rows import raw_frame, raw_row

AS_OF = "2025-01-01 00:00:00+00:00"


def _drop_day_file(spark, folder, day, rows, mode="error"):
    (
        raw_frame(spark, rows)
        .select(*EVENT_COLUMNS)
        .coalesce(1)
        .write.mode(mode)
        .option("header", "true")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(f"{folder}/events_{day}.csv")
    )


def test_stream_survives_restarts_and_counts_each_file_once(spark, tmp_path):
    folder, out, checkpoint = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "checkpoint")
    day1 = [raw_row(day="2024-07-01", time="2024-07-01 10:00:00+00:00"), raw_row(session="s2", day="2024-07-01")]
    day2 = [raw_row(day="2024-06-30"), raw_row(day="2024-06-30", event_type="purchase", price="3.50")]
    day2.append(raw_row(day="2024-06-30", time="2024-07-01 10:00:00+00:00"))

    _drop_day_file(spark, folder, "2024-07-01", day1)
    first = run_until_caught_up(spark, folder, out, checkpoint, AS_OF)
    assert {r["etl_date"] for r in first.collect()} == {"2024-07-01"}

    _drop_day_file(spark, folder, "2024-06-30", day2)
    run_until_caught_up(spark, folder, out, checkpoint, AS_OF)
    final = run_until_caught_up(spark, folder, out, checkpoint, AS_OF)

    expected = sessions.session_stats(cleaning.clean_events(raw_frame(spark, day1 + day2), AS_OF), AS_OF)
    assert sorted(map(tuple, final.select(*SESSION_COLUMNS).collect())) == sorted(
        map(tuple, expected.select(*SESSION_COLUMNS).collect())
    )


def test_parts_of_a_day_add_up_over_batches_and_restarts(spark, tmp_path):
    folder, out, checkpoint = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "checkpoint")
    day, parts = "2025-02-03", []
    for n in range(3):
        time = f"{day} 0{n}:30:00+00:00"
        parts += [raw_row(session="whole day", day=day, time=time), raw_row(session=f"part {n}", day=day, time=time, brand="two\nlines")]
        _drop_day_file(spark, folder, day, parts[-2:], mode="append")
        if n:  # the first two parts come in one run, one file at a time
            query = start_session_stream(spark, folder, out, checkpoint, "2025-03-01 00:00:00+00:00", max_files_per_trigger=1)
            query.awaitTermination()
    counts = {r["session_id"]: r["event_count"] for r in read_sessions(spark, out).collect()}
    assert counts == {"whole day": 3, "part 0": 1, "part 1": 1, "part 2": 1}


def test_streamed_files_may_order_their_columns_differently(spark, tmp_path):
    folder = tmp_path / "in"
    folder.mkdir()
    # Made-up day files for the test: the second has its columns reversed.
    for day, order in (("2024-03-01", EVENT_COLUMNS), ("2024-03-02", EVENT_COLUMNS[::-1])):
        row = dict.fromkeys(EVENT_COLUMNS, "") | {
            "event_time": f"{day} 07:00:00+00:00", "event_type": "view", "user_id": "7", "user_session": "s"
        }
        (folder / f"events_{day}.csv").write_text(",".join(order) + "\n" + ",".join(row[c] for c in order) + "\n")
    found = run_until_caught_up(spark, str(folder), str(tmp_path / "out"), str(tmp_path / "checkpoint"), AS_OF)
    assert sorted((r.etl_date, r.session_id, r.user_id) for r in found.collect()) == [("2024-03-01", "s", "7"), ("2024-03-02", "s", "7")]
