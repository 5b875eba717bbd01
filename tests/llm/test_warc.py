"""Web archives: exact round trips, revisits and damaged files. All pages are made up for the tests."""

from hashlib import sha256
from pathlib import Path

import pytest
import zstandard

from hirelake.llm import warc

PAGE = "<html>" + "a page that several addresses have " * 9


def pages(spark):
    rows = [(4, "http://x/4", PAGE), (2, "http://x/2", PAGE), (9, "http://x/9\r\nWARC-Type: fake", PAGE), (None, None, PAGE),
            (5, "u", "short"), (6, "u", "short"), (7, "u", None), (8, "u", ""), (1, "u", "é\r\n\r\n日本" * 40), (3, "u", "line\n" * 300_000)]
    return spark.createDataFrame([(*row, "x") for row in [*rows, rows[4]]], "page_id long, url string, html string, digest string")


def test_pages_come_back_as_written(spark, run_dir):
    warc.write_archives(pages(spark), f"{run_dir}/archives")
    found = warc.read_archives(spark, f"{run_dir}/archives").collect()
    assert {r["problem"] for r in found} == {None}
    got = sorted((r["record_id"], r["record_type"], r["refers_to"] or "", r["payload_bytes"], r["payload_digest"],
                  r["payload"] and bytes(r["payload"])) for r in found)
    want = []
    for r in pages(spark).collect():
        payload, first = (r["html"] or "").encode(), r["html"] == PAGE and r["page_id"] != 2
        want.append((f"<urn:page:{r['page_id']}>", "revisit" if first else "response", "<urn:page:2>" if first else "",
                     len(payload), sha256(payload).hexdigest(), None if first else payload))
    assert [r[:5] for r in got] == [r[:5] for r in sorted(want, key=lambda r: r[:5])]
    assert sorted(r[5] or b"" for r in got) == sorted(r[5] or b"" for r in want)
    assert "http://x/9%0D%0AWARC-Type:%20fake" in {r["uri"] for r in found}


def test_no_pages_no_records(spark, run_dir):
    warc.write_archives(pages(spark).limit(0), f"{run_dir}/archives")
    assert warc.read_archives(spark, f"{run_dir}/archives").count() == 0


@pytest.fixture(scope="module")
def records():
    texts = [f"page {i} {'of a made-up site ' * (i % 9)}".encode() for i in range(4000)]
    return [warc.make_record(i, "u", text, sha256(text).hexdigest(), None, "2024-01-01T00:00:00Z") for i, text in enumerate(texts)]


def test_archive_starts_with_its_dictionary_and_has_a_frame_for_each_record(records):
    frames = list(warc.compress_records(iter(records)))
    assert frames[0][:4] == warc.DICTIONARY_FRAME and len(frames) == len(records) + 1
    assert len(b"".join(frames)) < len(b"".join(map(zstandard.compress, records)))
    assert list(warc.archive_frames(memoryview(b"".join(frames)))) == records
    # The dictionary may also be stored as it is.
    plain = zstandard.decompress(frames[0][8:])
    raw = warc.DICTIONARY_FRAME + len(plain).to_bytes(4, "little") + plain
    assert list(warc.archive_frames(memoryview(b"".join([raw, *frames[1:]])))) == records


def test_damage_is_reported_after_the_sound_records(records):
    frames = list(warc.compress_records(iter(records)))
    whole = b"".join(frames)
    after = lambda data: [r["problem"] for r in warc.archive_records(memoryview(data))]
    assert after(whole[:-5]) == [None] * 3999 + ["frame is cut off"]
    assert after(b"".join(frames[:3]) + b"no frame") == [None] * 2 + ["not a Zstandard frame"]
    assert after(frames[0][:20]) == ["frame is cut off"]
    for cut in range(1, len(frames[1])):
        assert after(frames[0] + frames[1][:cut])[0] is not None


@pytest.mark.parametrize("old, new, problem", [
    (b"WARC/1.1", b"WARC/9.9", "not a WARC record"), (b"WARC-Date", b"X-Date", "no field warc-date"),
    (b"page 5", b"page 55", "wrong length"), (b"page 5", b"page 6", "wrong payload digest"),
    (b"Content-Length: 97", b"Content-Length: 96", "wrong payload length")])
def test_records_are_checked(records, old, new, problem):
    assert warc.parse_record(records[5])["problem"] is None
    assert warc.parse_record(records[5].replace(old, new))["problem"] == problem


def test_split_files_are_each_an_archive(spark, run_dir):
    rows = [(i, "u", f"{i} " * 50) for i in range(90)]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3), f"{run_dir}/archives")
    files = [p for p in Path(f"{run_dir}/archives").iterdir() if p.name.startswith("part-")]
    assert len(files) > 1
    found = [row["record_id"] for p in files for row in warc.archive_records(memoryview(p.read_bytes()))]
    assert sorted(found) == sorted(f"<urn:page:{i}>" for i in range(90))
