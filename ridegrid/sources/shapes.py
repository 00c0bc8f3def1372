"""Zipped zone shapefiles -> one row per shape with its attributes and bounding box.

Archives are decoded in parallel, one per row. Only the parts this package uses are read: each
shape's bounding box and outline from the ``.shp`` file and the attribute fields from the ``.dbf`` table.
"""

from __future__ import annotations

import io
import struct
import sys
import zipfile
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# The decoding functions run inside Python workers; ship them by value so that tasks do not
# depend on this package being importable on every executor.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHAPE_COLUMNS = (
    ("objectid", "bigint"),
    ("shape_leng", "double"),
    ("shape_area", "double"),
    ("zone", "string"),
    ("locationid", "bigint"),
    ("borough", "string"),
    ("xmin", "double"),
    ("ymin", "double"),
    ("xmax", "double"),
    ("ymax", "double"),
)
# What the outline of a shape encloses: its area in square map units and the centre of gravity.
OUTLINE_COLUMNS = (("shape_number", "bigint"), ("area", "double"), ("centre_x", "double"), ("centre_y", "double"))
_COLUMNS = SHAPE_COLUMNS + OUTLINE_COLUMNS
_SCHEMA = "path string, readable boolean, " + ", ".join(f"{n} {t}" for n, t in _COLUMNS)
# Shape types that hold rings: polygons, also with heights or measures.
_POLYGONS = (5, 15, 25)


def _enclosed(content: bytes) -> dict:
    """Area and centre of gravity of a polygon record: clockwise rings enclose land, the others are holes.

    Nothing if the record is too short for its points.
    """
    n_rings, n_points = struct.unpack("<2i", content[36:44])
    if min(n_rings, n_points) < 0 or len(content) < 44 + 4 * n_rings + 16 * n_points:
        return {}
    starts = np.frombuffer(content, "<i4", n_rings, 44)
    x, y = np.frombuffer(content, "<f8", 2 * n_points, 44 + 4 * n_rings).reshape(-1, 2).T
    if n_points < 3:
        return {"area": 0.0}
    # Relative to a corner, products of coordinates keep their precision.
    x0, y0 = x.min(), y.min()
    x, y = x - x0, y - y0
    edges = np.setdiff1d(np.arange(n_points - 1), starts[1:] - 1)
    doubled = x[edges + 1] * y[edges] - x[edges] * y[edges + 1]
    area = float(doubled.sum()) / 2
    # Rounding leaves a trace of area in rings that fold back on themselves.
    if area <= 1e-12 * x.max() * y.max():
        return {"area": 0.0}
    centre = [float(((v[edges] + v[edges + 1]) * doubled).sum() / (6 * area)) for v in (x, y)]
    return {"area": area, "centre_x": centre[0] + float(x0), "centre_y": centre[1] + float(y0)}


def shp_shapes(data: bytes) -> list[dict]:
    """Number, bounding box and outline of every record of a ``.shp`` file; a null shape has its number only."""
    shapes = []
    pos = 100
    while pos + 8 <= len(data):
        _, words = struct.unpack(">ii", data[pos : pos + 8])
        content = data[pos + 8 : pos + 8 + 2 * words]
        shape_type = struct.unpack("<i", content[:4])[0] if len(content) >= 4 else 0
        shape = {"shape_number": len(shapes) + 1}
        if shape_type and len(content) >= 36:
            shape |= dict(zip(("xmin", "ymin", "xmax", "ymax"), struct.unpack("<4d", content[4:36])))
            shape |= _enclosed(content) if shape_type in _POLYGONS else {"area": 0.0}
        shapes.append(shape)
        pos += 8 + 2 * max(words, 0)
    return shapes


def _number(text: str) -> int | float | None:
    """A number field's value; None if it is blank or holds no number."""
    try:
        return int(text)
    except ValueError:
        try:
            return float(text)
        except ValueError:
            return None


def dbf_records(data: bytes, encoding: str = "utf-8") -> list[dict | None]:
    """Records of a dBASE III table as dicts keyed by lower-cased field name; None if deleted.

    Text loses the blanks around it, so a blank field is an empty string; a blank number is None.
    """
    count, header_len, record_len = struct.unpack("<IHH", data[4:12])
    fields = []
    pos = 32
    while data[pos] != 0x0D:
        name = data[pos : pos + 11].split(b"\x00", 1)[0].decode("ascii").lower()
        fields.append((name, chr(data[pos + 11]), data[pos + 16]))
        pos += 32
    out = []
    for i in range(count):
        record = data[header_len + i * record_len : header_len + (i + 1) * record_len]
        row, offset = {}, 1
        for name, kind, length in fields:
            text = record[offset : offset + length].decode(encoding, errors="replace").strip(" \x00")
            offset += length
            row[name] = text if kind not in "NF" else _number(text)
        out.append(None if record[:1] == b"*" else row)
    return out


def decode_archive(content: bytes) -> list[dict]:
    """The shapes of one zipped shapefile with their attributes, as dicts.

    The nth record belongs to the nth shape; a deleted record drops out together with its shape.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        names = {name.lower().rpartition(".")[2]: name for name in archive.namelist()}
        shapes = shp_shapes(archive.read(names["shp"]))
        records = dbf_records(archive.read(names["dbf"]))
    return [record | shape for record, shape in zip(records, shapes) if record is not None]


def _typed(values: pd.Series, kind: str) -> pd.Series:
    """Values of one column type; what is not of that type is missing."""
    if kind == "string":
        return values.map(lambda v: v if isinstance(v, str) else None if pd.isna(v) else str(v)).astype(object)
    numbers = pd.to_numeric(values, errors="coerce")
    return numbers.where(numbers % 1 == 0).astype("Int64") if kind == "bigint" else numbers.astype("float64")


def _table(shapes: list[dict], readable: bool) -> pd.DataFrame:
    frame = pd.DataFrame(shapes, columns=[n for n, _ in _COLUMNS])
    return pd.DataFrame({"readable": readable} | {n: _typed(frame[n], t) for n, t in _COLUMNS}, index=frame.index)


def _decode_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            try:
                shapes = _table(decode_archive(bytes(content)), True)
            except Exception:
                # Delivered bytes can be broken in any way: encrypted, cut off, of another kind.
                shapes = _table([{}], False)
            yield shapes.assign(path=path)


def decode_archives(archives: DataFrame) -> DataFrame:
    """One row per shape of every archive (``path``, ``content``), with ``path`` and ``readable``.

    An archive that cannot be read gives one row with ``readable`` false and no values.
    """
    return archives.select("path", "content").mapInPandas(_decode_batches, schema=_SCHEMA)
