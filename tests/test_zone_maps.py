"""Zipped shapefiles and zones found by coordinates. All maps are made up for the tests."""

from __future__ import annotations

import io
import math
import struct
import zipfile
from ridegrid.plans.zones import build_zone_table
from ridegrid.sources.shapes import decode_archives

FIELDS = (("LocationID", "N", 10), ("ZONE", "C", 20), ("objectid", "N", 9), ("borough", "C", 10), ("extra", "C", 3), ("Shape_Leng", "N", 12), ("Shape_Area", "N", 12))


def zipped_map(shapes) -> bytes:
    """A shapefile of (deleted, box or None, values of FIELDS)."""
    shp, dbf = io.BytesIO(bytes(100)), io.BytesIO()
    shp.seek(100)
    for i, (_, box, _) in enumerate(shapes, 1):
        content = struct.pack("<i4d2i", 5, *box, 0, 0) if box else struct.pack("<i", 0)
        shp.write(struct.pack(">2i", i, len(content) // 2) + content)
    dbf.write(struct.pack("<4BIHH20x", 3, 121, 1, 1, len(shapes), 33 + 32 * len(FIELDS), 1 + sum(f[2] for f in FIELDS)))
    for name, kind, length in FIELDS:
        dbf.write(struct.pack("<11sc4xBB14x", name.encode(), kind.encode(), length, 0))
    dbf.write(b"\r")
    for deleted, _, values in shapes:
        dbf.write(b"*" if deleted else b" ")
        for (_, kind, length), value in zip(FIELDS, values):
            text = str(value).encode()
            dbf.write(text.rjust(length) if kind == "N" else text.ljust(length))
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as archive:
        archive.writestr("sub/ZONES.SHP", shp.getvalue())
        archive.writestr("sub/ZONES.DBF", dbf.getvalue())
    return out.getvalue()


def test_deleted_records_take_their_shapes_along(spark):
    shapes = [
        (False, (0.0, 0.0, 2.0, 2.0), (1, "Ä zone", 1, "", "x", 1.5, 2)),
        (True, (9.0, 9.0, 9.0, 9.0), (2, "gone", 2, "b", "x", 1, 2)),
        (False, None, (1234567890, " padded ", 3, "b", "x", 1, 2)),
        (False, (4.0, 4.0, 6.0, 6.0), (1, "again", 4, "b", "x", 1, 2)),
    ]
    archives = spark.createDataFrame([("a.zip", zipped_map(shapes)), ("bad.zip", b"no zip"), ("b.zip", zipped_map(shapes[:1]))], "path string, content binary")
    decoded = decode_archives(archives)
    rows = {r.objectid: r for r in decoded.where("path = 'a.zip'").collect()}
    assert set(rows) == {1, 3, 4}
    assert (rows[4].xmin, rows[4].ymax, rows[1].borough, rows[1].zone) == (4.0, 6.0, "", "Ä zone")
    assert (rows[3].locationid, rows[3].zone, rows[3].xmin) == (1234567890, "padded", None)
    assert [r.path for r in decoded.where("not readable").collect()] == ["bad.zip"]
    table = build_zone_table(decoded.where("readable"), within=("path",))
    # Id 1 lies on two shapes of one map, which gives four rows there and leaves the other map alone.
    assert sorted((r.path, r.locationid) for r in table.collect()) == [("a.zip", 1)] * 4 + [("a.zip", 1234567890), ("b.zip", 1)]
    assert table.where("locationid = 1234567890").first().latitude is None


def test_no_content_ends_the_job(spark):
    good = zipped_map([(False, (0.0, 0.0, 1.0, 1.0), ("no number", "A", 1, "N", "", 1, 1))])
    encrypted = bytearray(good)
    for mark, at in ((b"PK\x03\x04", 6), (b"PK\x01\x02", 8)):
        start = encrypted.find(mark)
        while start >= 0:
            encrypted[start + at] |= 1
            start = encrypted.find(mark, start + 1)
    contents = {"good": good, "encrypted": bytes(encrypted), "cut": good[:200], "empty": b"", "noise": bytes(range(256)) * 9}
    rows = decode_archives(spark.createDataFrame([(k, bytearray(v)) for k, v in contents.items()], "path string, content binary")).collect()
    assert {r.path: (r.readable, r.zone, r.locationid) for r in rows} == {"good": (True, "A", None)} | {k: (False, None, None) for k in contents if k != "good"}
