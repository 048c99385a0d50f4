import base64
import hashlib
import io
import random

import pytest
import zstandard

from premia.llm import web_archive as wa

SCHEMA = "url string, page_id long, html string, refers_to string, payload binary"


def pages() -> list[tuple]:
    """Made-up pages: copies from two to many, repeated rows, a repeated page_id, nulls, long and broken html."""
    rng = random.Random(4)
    frame = "<!DOCTYPE html><html><head><title>{}</title></head><body><p>{}</p></body></html>"
    word = lambda: "".join(rng.choice("abcdefghé") for _ in range(6))
    rows = [(f"https://example.org/{i}", i, frame.format(word(), " ".join(word() for _ in range(40)))) for i in range(300)]
    rows += [("https://example.org/copy", 1000 - i, rows[0][2]) for i in range(200)] + [("http://a b/é\r\nX: y", -5, rows[7][2])]
    rows += [rows[3], rows[3], ("https://example.org/other", 900, "another page"), (None, 2**62, None), ("", -2**63, ""),
             ("https://example.org/long", 2000, "P*M\x18\0\0\0\0\r\n\r\n" * 20_000), ("x", 2001, rng.randbytes(90_000).hex())]
    return [(*row, "x", None) for row in rows]


def expected(rows: list[tuple], min_bytes: int) -> list[tuple]:
    first, found = {}, []
    for _, page, html, *_ in rows:
        first[html or ""] = min(first.get(html or "", page), page)
    for _, page, html, *_ in rows:
        payload = (html or "").encode()
        revisit = page != first[html or ""] and len(payload) >= min_bytes
        found.append((page, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                      "revisit" if revisit else "response", first[html or ""] if revisit else None,
                      None if revisit else payload))
    return sorted(found, key=repr)


def columns(record) -> tuple:
    payload = None if record.payload is None else bytes(record.payload)
    return (record.page_id, record.payload_bytes, record.payload_digest, record.record_type, record.refers_to, payload)


@pytest.mark.parametrize("min_bytes", [0, 1, 10**6])
def test_archives_give_back_every_page(spark, tmp_path, min_bytes):
    path = f"file://{tmp_path}/archive"
    wa.write_archives(spark.createDataFrame(pages(), SCHEMA).repartition(3), path, min_bytes)
    records = wa.read_archives(spark, path).collect()
    assert sorted(map(columns, records), key=repr) == expected(pages(), min_bytes)
    assert {r.url for r in records if r.page_id == -5} == {"http://a%20b/%C3%A9%0D%0AX:%20y"}
    assert all(r.payload is None for r in wa.read_archives(spark, path, payloads=False).collect())


def test_no_pages_no_records(spark, tmp_path):
    path = f"file://{tmp_path}/archive"
    wa.write_archives(spark.createDataFrame([], SCHEMA), path)
    assert wa.read_archives(spark, path).count() == 0


def test_files_are_plain_zstandard_with_a_leading_dictionary():
    records = [wa.warc_record({"page_id": i, "url": url, "html": html, "refers_to": None}, "2020-01-01T00:00:00Z")
               for url, i, html, *_ in pages()]
    frames = list(wa.compressed(iter(records)))
    held = frames[0]
    assert held[:4] == bytes([0x5D, 0x2A, 0x4D, 0x18]) and int.from_bytes(held[4:8], "little") == len(held) - 8
    archive = b"".join(frame + wa.EMPTY_FRAME.encode() for frame in frames)
    reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(held[8:]))
    assert reader.stream_reader(io.BytesIO(archive), read_across_frames=True).read() == b"".join(records)
    assert list(wa.decompressed(memoryview(archive))) == records
    alone = sum(len(zstandard.compress(record, wa.LEVEL)) for record in records[:300])
    assert sum(map(len, frames[1:301])) < 0.8 * alone
    with pytest.raises(ValueError):
        list(wa.decompressed(memoryview(archive[:-20])))


def test_damaged_payloads_are_found():
    record = wa.warc_record({"page_id": 1, "url": "u", "html": "some page", "refers_to": None}, "2020-01-01T00:00:00Z")
    with pytest.raises(ValueError):
        wa.parsed(record.replace(b"some page", b"same page"), True)
