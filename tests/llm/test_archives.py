"""ARC files written by hand, converted to WARC and read back."""

import base64
import gzip
import hashlib
import os

from pyspark.sql import functions as F

from claimlens.llm import archives

INTRODUCTIONS = {1: b"1 0 example\nURL IP-address Archive-date Content-type Archive-length\n",
                 2: b"2 0 example\nURL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length\n"}


def arc_record(version, url, content, media="text/html", date="20010203040506"):
    middle = b" 200 - - 0 x.arc" if version == 2 else b""
    return b"%s 192.0.2.7 %s %s%s %d\n%s\n" % (url.encode(), date.encode(), media.encode(), middle, len(content), content)


def page(number, payload, end=b"\r\n"):
    return b"HTTP/1.0 200 OK" + end + b"X-Page-Id: %d" % number + end + end + payload


def write_arc(folder, version, records, tail=b""):
    path = os.path.join(folder, f"v{version}.arc.gz")
    start = arc_record(version, f"filedesc://v{version}.arc", INTRODUCTIONS[version], "text/plain")
    with open(path, "wb") as out:  # one gzip member per record, as crawlers write them
        for record in [start, *records]:
            out.write(gzip.compress(record))
        out.write(gzip.compress(tail))


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def test_arc_to_warc_and_back(spark, scratch):
    source, target = os.path.join(scratch, "arc"), os.path.join(scratch, "warc")
    os.mkdir(source)
    # Made-up payloads: line breaks, control strings of both formats, bytes that are no text, copies, nothing, a long one.
    payloads = {5: b"a\r\n\r\nWARC/1.1\r\n\r\nb\n", 3: b"same", 9: b"same", 4: b"\xff\x00\n\n", 7: b"", 8: b"", 6: b"long \n" * 300_000, 2: b"same"}
    addresses = {3: "http://e.test/a b c"}
    first, second = [[arc_record(v, addresses.get(i, f"http://e.test/{i}"), page(i, payloads[i], b"\n" if i == 9 else b"\r\n")) for i in part]
                     for v, part in ((1, (5, 3, 9, 4)), (2, (7, 8, 6, 2)))]
    write_arc(source, 1, [*first, arc_record(1, "dns:e.test", b"192.0.2.7", "text/dns")], b"no header\n")
    write_arc(source, 2, second, b"http://e.test/cut 192.0.2.7 20010203040506 text/html 200 - - 0 x.arc 999\nHTTP/1.0 200 OK\r\n\r\nbroken off")
    archives.convert(spark, source, target, key=archives.http_field("X-Page-Id").cast("long"))
    rows = archives.read_warc(spark, target).withColumn("id", archives.http_field("X-Page-Id").cast("int")).collect()
    pages = {r["id"]: r for r in rows if r["id"]}
    assert pages.keys() == payloads.keys()
    for number, row in pages.items():
        fields, payload = row["fields"], payloads[number]
        original = min(i for i, other in payloads.items() if other == payload)
        assert fields["warc-type"] == ("response" if number == original else "revisit")
        assert bytes(row["payload"]) == (payload if number == original else b"")
        assert (fields["warc-payload-digest"], fields["x-payload-length"]) == ("sha1:" + digest(payload), str(len(payload)))
        assert fields["warc-date"] == "2001-02-03T04:05:06Z"
        if number != original:
            assert fields["x-refers-to-key"] == str(original)
            assert fields["warc-refers-to"] == pages[original]["fields"]["warc-record-id"]
    assert pages[3]["fields"]["warc-target-uri"] == "http://e.test/a b c"
    kinds = sorted(r["fields"]["warc-type"] for r in rows if not r["id"])
    assert kinds == ["resource", "response", "warcinfo", "warcinfo"]
    (cut,) = (r for r in rows if r["fields"].get("warc-truncated"))
    assert bytes(cut["payload"]).rstrip() == b"broken off"
    assert len({r["fields"]["warc-record-id"] for r in rows}) == len(rows)


def test_small_payloads_stay_whole_and_empty_folders_give_no_rows(spark, scratch):
    source = os.path.join(scratch, "arc")
    os.mkdir(source)
    write_arc(source, 1, [arc_record(1, f"http://e.test/{i}", page(i, b"same")) for i in range(3)])
    archives.convert(spark, source, os.path.join(scratch, "warc"), min_bytes=5)
    kinds = archives.read_warc(spark, os.path.join(scratch, "warc")).select(F.col("fields")["warc-type"].alias("kind")).groupBy("kind").count()
    assert {r["kind"]: r["count"] for r in kinds.collect()} == {"response": 3, "warcinfo": 1}
    os.mkdir(os.path.join(scratch, "none"))
    archives.convert(spark, os.path.join(scratch, "none"), os.path.join(scratch, "no-warc"))
    assert archives.read_warc(spark, os.path.join(scratch, "no-warc")).count() == 0
