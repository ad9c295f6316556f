"""Archives hold what was written, and equal payloads only once."""

import hashlib
import zlib

import pytest

from carelake.llm import warc

SCHEMA = "page_id long, url string, html string"


def test_round_trip_with_copies_and_odd_rows(spark, scratch):
    long = "é\r\n\r\n<p>" * 300
    rows = [(1, "http://a/\r\nX: 1", long), (7, None, long), (3, "http://b/ü?q=%20 x", long),
            (4, "u", "short"), (5, "u", "short"), (6, "", None), (None, "n", long), (8, "v", ""),
            (4, "u", "short")]
    marked = warc.mark_revisits(spark.createDataFrame(rows, SCHEMA))
    index = spark.createDataFrame(warc.write_archives(marked, scratch).collect(), warc.INDEX)
    got = warc.read_archives(index, scratch).collect()
    want = []
    for page_id, url, html in rows:
        data = (html or "").encode()
        revisit = html == long and page_id != 7
        want.append((page_id, url, "revisit" if revisit else "response", 7 if revisit else None,
                     len(data), hashlib.sha1(data).hexdigest(), None if revisit else html or ""))
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)


def test_selected_records_are_read_alone(spark, scratch):
    rows = [(i, f"http://h/{i}", f"<p>{i}</p>" * (i % 50)) for i in range(500)]
    marked = warc.mark_revisits(spark.createDataFrame(rows, SCHEMA))
    index = spark.createDataFrame(warc.write_archives(marked, scratch).collect(), warc.INDEX)
    got = warc.read_archives(index.where("page_id % 7 = 0"), scratch)
    assert {r.page_id: r.payload for r in got.collect()} == {
        i: html for i, _, html in rows if i % 7 == 0}


@pytest.mark.parametrize("damaged", [b"<p>tezt", b"<p>tex"])
def test_damaged_payload_is_an_error(damaged):
    # The damage is made up for the test.
    record = warc._record({"page_id": 1, "url": "u", "html": "<p>text", "refers_to": None,
                           "payload_digest": hashlib.sha1(b"<p>text").hexdigest()})
    assert warc.read_record(zlib.compress(record, wbits=31))["payload"] == "<p>text"
    end = record.index(b"<p>text")
    cut = record[:end] + damaged + (b"" if len(damaged) < 7 else record[end + 7:])
    with pytest.raises(ValueError, match="damaged"):
        warc.read_record(zlib.compress(cut, wbits=31))


def test_empty_table(spark):
    assert warc.archive_round_trip(spark.createDataFrame([], SCHEMA)).count() == 0
