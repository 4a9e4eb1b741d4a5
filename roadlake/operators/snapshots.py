"""Select the snapshot image for each camera frame and build its object name and URL."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    concat,
    isnotnull,
    lit,
    nullif,
    regexp_extract,
    replace,
    translate,
    try_url_decode,
    url_encode,
    when,
)

from roadlake.functions.columns import ColumnLike, to_column

# A baseline JPEG of one grey (128, 128, 128) pixel, segment by segment.
PLACEHOLDER_IMAGE = bytes.fromhex(
    "ffd8"  # start of image
    + "ffe0 0010 4a46494600 0101 00 0001 0001 0000"  # JFIF header
    + "ffdb 0043 00"  # quantisation table
    + "01" * 64
    + "ffc0 0011 08 0001 0001 03 011100 021100 031100"  # 1 x 1 pixels, three components
    + "ffc4 0014 00 01000000000000000000000000000000 00"  # DC table: one code, for zero difference
    + "ffc4 0014 10 01000000000000000000000000000000 00"  # AC table: one code, for end of block
    + "ffda 000c 03 0100 0200 0300 003f00 03"  # three blocks of zeros, which decode to mid-grey
    + "ffd9"  # end of image
)


def bucket_url(bucket: str, region: str) -> str:
    """Return the public URL of an S3 bucket, for use as `base_url`."""
    return f"https://{bucket}.s3.{region}.amazonaws.com"


def object_name(frame_id: ColumnLike = "frame_id") -> Column:
    """Return the object name under which a frame's image is stored, listed and served.

    Ids containing characters reserved in paths or URLs are percent-encoded, with `~` in place
    of `%`, so that the name never needs further escaping.
    """
    escaped = translate(replace(url_encode(frame_id), lit("+"), lit("%20")), "%", "~")
    safe_id = when(
        to_column(frame_id).rlike(r"[/\\?#%+~\p{Cntrl}]"), escaped
    ).otherwise(to_column(frame_id))
    return concat(lit("traffic_"), safe_id, lit(".jpg"))


def snapshot_url(base_url: str, frame_id: ColumnLike = "frame_id") -> Column:
    """Return the URL of a frame's image, or null if the frame id is null."""
    return concat(lit(f"{base_url.rstrip('/')}/"), object_name(frame_id))


def parse_frame_id(url: ColumnLike = "snapshot") -> Column:
    """Extract the frame id from a snapshot URL, or return null if the URL is not for a frame's image."""
    encoded_id = nullif(regexp_extract(url, r"/traffic_([^/]+)\.jpg\z", 1), lit(""))
    return coalesce(
        when(
            to_column(url).contains("~"),
            try_url_decode(translate(encoded_id, "~", "%")),
        ),
        encoded_id,
    )


def resolve_snapshots(frames: DataFrame, base_url: str) -> DataFrame:
    """Return the `source`, `object_name`, `snapshot` URL and `content` for each frame.

    The content is the primary image, falling back to the secondary image and then the placeholder.
    Only null counts as missing: empty or truncated bytes are passed through unchanged.
    """
    source = when(isnotnull("primary_image"), "primary").when(
        isnotnull("secondary_image"), "secondary"
    )
    return frames.select(
        "frame_id",
        source.otherwise("placeholder").alias("source"),
        object_name().alias("object_name"),
        snapshot_url(base_url).alias("snapshot"),
        coalesce("primary_image", "secondary_image", lit(PLACEHOLDER_IMAGE)).alias(
            "content"
        ),
    )
