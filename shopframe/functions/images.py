"""Uploaded images: declared-type screening, stored paths and content sniffing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopframe.config import ACCEPTED_IMAGE_TYPES, UPLOAD_LIMIT_BYTES

# Leading bytes of the image formats recognised when sniffing content.
PNG_MAGIC = "89504E470D0A1A0A"
JPEG_MAGIC = "FFD8FF"
GIF_MAGIC = "47494638"          # 'GIF8'
RIFF_MAGIC = "52494646"         # 'RIFF'
WEBP_MAGIC = "57454250"         # 'WEBP' at bytes 9-12


def screen_reason(mimetype: Column, size: Column) -> Column:
    """'bad_type', 'too_large' or 'ok' for a declared type and size."""
    return (F.when(~F.coalesce(mimetype.isin(*ACCEPTED_IMAGE_TYPES), F.lit(False)), F.lit("bad_type"))
            .when(size > UPLOAD_LIMIT_BYTES, F.lit("too_large"))
            .otherwise(F.lit("ok")))


def stored_path(ts: Column, originalname: Column) -> Column:
    """'uploads/' + UTC ISO time with milliseconds + 'Z' + original name."""
    iso = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSS")
    return F.concat(F.lit("uploads/"), iso, F.lit("Z"), originalname)


def detect_type(head: Column) -> Column:
    """'png', 'jpeg', 'gif', 'webp', 'empty' or 'other' from leading bytes."""
    h = F.hex(head)
    return (F.when(F.length(head) == 0, F.lit("empty"))
            .when(h.startswith(PNG_MAGIC), F.lit("png"))
            .when(h.startswith(JPEG_MAGIC), F.lit("jpeg"))
            .when(h.startswith(GIF_MAGIC), F.lit("gif"))
            .when(h.startswith(RIFF_MAGIC) & (F.substring(h, 17, 8) == WEBP_MAGIC), F.lit("webp"))
            .otherwise(F.lit("other")))


def declared_type(mimetype: Column) -> Column:
    m = F.lower(mimetype)
    return F.when(m == "image/jpg", F.lit("image/jpeg")).otherwise(m)
