"""Builders of small feed records and archives for tests.

All records, URLs and file names here are made up for the tests.
"""

from __future__ import annotations

import io
import zipfile


def record(event_id="1", root="14", tone="-2.5", lat="1.0", lon="1.0", added="20260318001500",
           url="https://a.example/x", sources="2", articles="3", width=61, country="AA"):
    fields = [""] * 61
    fields[0], fields[28], fields[30], fields[32], fields[33], fields[34] = event_id, root, "-5", sources, articles, tone
    fields[53], fields[56], fields[57], fields[59], fields[60] = country, lat, lon, added, url
    if width < 61:
        fields = fields[:width]
    while len(fields) < width:
        fields.append("extra")
    return "\t".join(fields)


def zip_bytes(members: list[tuple[str, str]]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for name, text in members:
            z.writestr(name, text)
    return buf.getvalue()


def feed_zip(name: str, lines: list[str]) -> bytes:
    return zip_bytes([(name.removesuffix(".zip"), "".join(line + "\n" for line in lines))])
