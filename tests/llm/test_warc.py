import gzip
import pathlib
import random

from ledgerline.llm.warc import page_records, payload_digest, read_archives, salvage, to_record, write_archives

DATE = "2024-01-01T00:00:00Z"


def records(n):
    return [to_record(i, f"http://a.example/{i}", f"<p>page {i}</p>".encode() * 50, None, DATE) for i in range(n)]


def ids(parts):
    return [p.headers["warc-record-id"][10:-1] for p in parts if p.problem is None]


def gaps(parts):
    return [(p.start, p.end) for p in parts if p.problem]


def test_records_after_damage_are_recovered():
    members = [gzip.compress(r) for r in records(5)]
    whole = b"".join(members)
    assert ids(salvage(whole)) == list("01234") and gaps(salvage(whole)) == []
    first, second = len(members[0]), len(members[0] + members[1])
    # Damage made up for the test: a changed byte, a cut member, and bytes that belong to none.
    changed = bytearray(whole)
    changed[first + 40] ^= 0xFF
    assert ids(salvage(bytes(changed))) == list("0234") and gaps(salvage(bytes(changed))) == [(first, second)]
    cut = members[0] + members[1][:-30] + members[2]
    assert ids(salvage(cut)) == ["0", "2"] and gaps(salvage(cut)) == [(first, second - 30)]
    junk = b"junk" + whole + members[0][:50]
    assert ids(salvage(junk)) == list("01234") and gaps(salvage(junk)) == [(0, 4), (4 + len(whole), 54 + len(whole))]


def test_records_before_damage_in_one_member_are_kept():
    noise = random.Random(1)
    many = [to_record(i, None, noise.randbytes(900), None, DATE) for i in range(50)]
    whole = gzip.compress(b"".join(many))
    # Damage made up for the test: changed bytes near the end, and an end that is missing.
    changed = bytearray(whole)
    changed[-3000:-2990] = b"\xff" * 10
    for data in (bytes(changed), whole[:-3000]):
        found = list(salvage(data + gzip.compress(many[0])))
        assert ids(found)[:45] == [str(i) for i in range(45)] and ids(found)[-1] == "0" and len(gaps(found)) == 1
        assert len(ids(list(salvage(data)))) >= 45


def test_plain_archives_are_salvaged_too():
    plain = records(4)
    data = plain[0] + plain[1].replace(b"page 1", b"page X") + plain[2][:-90] + b"\n" + plain[3]
    assert ids(salvage(data)) == ["0", "3"]
    assert ids(salvage(gzip.compress(b"".join(plain)))) == list("0123")
    assert list(salvage(b"")) == []


def test_pages_survive_the_round_trip(spark, scratch):
    pages = [
        (1, "http://a/", "<p>é</p>"), (2, "http://b/ c\n", "<p>é</p>"), (3, None, None), (4, "x", ""), (5, "x", "y\r\n\r\nWARC/1.1\r\n"),
        (None, "x", "<p>é</p>"), (1, "http://a/", "<p>é</p>"), (6, "big", "ab" * (9 << 20)),
    ]
    table = spark.createDataFrame([(*p, 1) for p in pages], "page_id long, url string, html string, first long")
    write_archives(table, f"{scratch}/a")
    read = read_archives(spark, f"{scratch}/a")
    assert read.where("problem is not null").count() == 0
    bodies = {bytes(r.payload).decode() for r in read.where("record_type = 'response'").collect()}
    assert bodies == {h or "" for _, _, h in pages}
    first = {"<p>é</p>": 1, "": 3}
    expected = []
    for page, _, html in pages:
        body = html or ""
        to = first.get(body) if first.get(body, page) != page else None
        expected.append((page, len(body.encode()), payload_digest(body.encode()), "revisit" if to else "response", to))
    assert sorted(map(repr, map(tuple, page_records(read).collect()))) == sorted(map(repr, expected))


def test_small_payloads_and_empty_tables(spark, scratch):
    table = spark.createDataFrame([(1, "a", "xy"), (2, "b", "xy")], "page_id long, url string, html string")
    write_archives(table, f"{scratch}/b", min_revisit_bytes=3)
    assert page_records(read_archives(spark, f"{scratch}/b")).where("record_type = 'response'").count() == 2
    write_archives(table.limit(0), f"{scratch}/c")
    assert read_archives(spark, f"{scratch}/c").count() == 0


def test_archives_are_limited_by_size(spark, scratch):
    noise = random.Random(2)
    bodies = [noise.randbytes(noise.choice([10, 900, 9000])).hex() for _ in range(200)]
    bodies[50] = noise.randbytes(40_000).hex()
    table = spark.createDataFrame([(i, "u", b) for i, b in enumerate(bodies)], "page_id long, url string, html string").coalesce(2)
    write_archives(table, f"{scratch}/d", archive_bytes=30_000)
    sizes = {str(p): p.stat().st_size for p in pathlib.Path(f"{scratch}/d").rglob("part-*")}
    held = {r.archive.removeprefix("file:"): r["count"] for r in read_archives(spark, f"{scratch}/d").groupBy("archive").count().collect()}
    assert sum(held.values()) == len(bodies) and set(held) == set(sizes)
    assert [held[path] for path, size in sizes.items() if size > 30_000] == [1]
    assert len(sizes) < 2 + sum(sizes.values()) / 15_000
