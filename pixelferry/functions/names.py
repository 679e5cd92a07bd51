"""Column expressions for file names, folder names and URIs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    btrim,
    coalesce,
    concat,
    concat_ws,
    forall,
    lit,
    lower,
    md5,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    sha2,
    split,
    substring,
    substring_index,
    to_json,
    when,
)

# Images with one of these extensions keep their original file name.
IMAGE_SUFFIXES = ("jpg", "jpeg", "png", "gif", "bmp", "tiff")
# Subfolder of the output root that holds the images of all datasets.
IMAGES_FOLDER = "saved_images"
MAX_NAME_BYTES = 255

_IMAGE_SUFFIX = rf"(?i)\.({'|'.join(IMAGE_SUFFIXES)})\z"
_URI_STEM = r"(?s)\A.+/([^/.]+)\.."


def null_if_empty(text: Column) -> Column:
    """Replace an empty string with null."""
    return when(text != "", text)


def has_image_suffix(path: Column) -> Column:
    """Return whether the path has an image extension, ignoring case. False for null."""
    return path.isNotNull() & path.rlike(_IMAGE_SUFFIX)


def image_suffix(path: Column) -> Column:
    """Extract the lowercase image extension without the dot, or null if there is none."""
    return null_if_empty(lower(regexp_extract(path, _IMAGE_SUFFIX, 1)))


def kept_name(path: Column) -> Column:
    """Return the path to use as the file name if it has an image extension, otherwise null."""
    return when(has_image_suffix(path), path)


def deterministic_uuid(*parts: Column) -> Column:
    """Build a name-based UUID from the parts, so that task retries produce the same value."""
    digest = md5(to_json(array(*(part.cast("string") for part in parts))))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
    )


def image_filename(path: Column, *row_key: Column) -> Column:
    """Return the output file name: the original name, or a UUID of the row key plus ``.jpg``."""
    return coalesce(kept_name(path), concat(deterministic_uuid(*row_key), lit(".jpg")))


def is_legal_name(name: Column) -> Column:
    """Return whether the name is a valid file name (a single path segment). False for null."""
    return (
        name.isNotNull()
        & ~name.isin("", ".", "..")
        & ~name.contains("/")
        & ~name.contains("\0")
        & (octet_length(name) <= MAX_NAME_BYTES)
    )


def is_valid_relative_path(path: Column) -> Column:
    """Return whether the path is relative and every segment is a valid file name."""
    return forall(split(path, "/"), is_legal_name)


def normalize_path(path: Column) -> Column:
    """Remove empty and ``.`` segments from a relative path. Absolute paths are left unchanged."""
    segments = F.filter(split(path, "/"), lambda segment: ~segment.isin("", "."))
    return when(path.startswith("/"), path).otherwise(array_join(segments, "/"))


def escapes_folder(path: Column) -> Column:
    """Detect path traversal: return whether the path is absolute or has a ``..`` segment."""
    return path.startswith("/") | array_contains(split(path, "/"), "..")


def sanitize_name(text: Column) -> Column:
    """Convert any text to a valid file name: a readable slug plus a hash of the full text."""
    slug = substring(regexp_replace(text, "[^A-Za-z0-9]+", "-"), -80, 80)
    return concat_ws("-", btrim(slug, lit("-")), substring(sha2(text, 256), 1, 24))


def safe_path(path: Column) -> Column:
    """Return a valid relative path unchanged, and sanitize any other into a single file name."""
    return when(is_valid_relative_path(path), path).otherwise(sanitize_name(path))


def path_basename(path: Column) -> Column:
    """Return the text after the last slash, or the whole path if it has no slash."""
    return substring_index(path, "/", -1)


def join_path(folder: Column, name: Column) -> Column:
    """Return ``folder/name``, or null if either part is null."""
    return concat(folder, lit("/"), name)


def images_folder(subfolder: Column) -> Column:
    """Return a dataset's image folder, relative to the output root."""
    return join_path(lit(IMAGES_FOLDER), subfolder)


def uri_stem(uri: Column) -> Column:
    """Extract the last path segment that has an extension, up to its first dot.

    Returns the URI unchanged if no segment matches.
    """
    return coalesce(nullif(regexp_extract(uri, _URI_STEM, 1), lit("")), uri)
