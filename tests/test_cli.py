import json

import pytest

from sessionlake import cli


def _run(capsys, *argv):
    assert cli.main(list(argv)) == 0
    return json.loads(capsys.readouterr().out.strip().splitlines()[-1])


def test_command_line_stream_once(spark, tmp_path, capsys):
    folder = tmp_path / "in" / "events_2024-01-02.csv"
    folder.parent.mkdir()
    # Made-up day file for the test.
    folder.write_text(
        "event_time,event_type,product_id,category_id,category_code,brand,price,user_id,user_session\n"
        "2024-01-02 10:00:00+00:00,view,1,10,a.b,acme,5.00,7,s1\n"
        "2024-01-02 10:05:00+00:00,purchase,1,10,a.b,acme,19.99,7,s1\n"
    )
    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "ck")
    report = _run(capsys, "stream", "--input", str(tmp_path / "in"), "--out", out, "--checkpoint", checkpoint,
                  "--once", "--as-of", "2025-01-01 00:00:00")
    assert report["batches"] >= 1
    from sessionlake.sources.outputs import read_sessions

    rows = read_sessions(spark, out).collect()
    assert [(r["etl_date"], r["event_count"], r["purchase_count"]) for r in rows] == [("2024-01-02", 2, 1)]
