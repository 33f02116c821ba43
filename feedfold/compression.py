"""Read and write compressed CSV files. The codec is determined by the file extension alone."""

from __future__ import annotations

import bz2
import gzip
import lzma
import zipfile
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO

from feedfold.functions.sql import Sql

_STREAM_FORMATS = {".gz": gzip, ".bz2": bz2, ".xz": lzma}
_DECOMPRESSION_ERRORS = (
    EOFError,
    gzip.BadGzipFile,
    lzma.LZMAError,
    zipfile.BadZipFile,
    zlib.error,
)
_ZIP_MEMBER = "part.csv"
_LEAST_XZ_WINDOW = 256 << 10
_USUAL_XZ_WINDOW = 8 << 20


class CorruptArchiveError(ValueError):
    """Raised when a file is corrupt, truncated or not in the format its extension indicates."""


def compression_extension(file_name: Sql) -> Sql:
    """Return the file name's compression extension in lower case, or an empty string if it has none."""
    # Avoid Spark's lower(): it loads Unicode tables, which takes seconds in every JVM.
    return rf"translate(regexp_extract({file_name}, r'(?i)\.(?:gz|bz2|xz|zip)\z', 0), 'BGIPXZ', 'bgipxz')"


@contextmanager
def decompressing(source: BinaryIO, ending: str) -> Iterator[BinaryIO]:
    """Yield a decompressed stream of ``source``. Raises :class:`CorruptArchiveError` once corruption is detected."""
    try:
        if ending == ".zip":
            with _open_single_member(source) as member:
                yield member
        elif ending:
            with _STREAM_FORMATS[ending].open(source, "rb") as stream:
                yield stream
        else:
            yield source
    except (OSError, *_DECOMPRESSION_ERRORS) as error:
        # bzip2 has no dedicated exception type. Other I/O errors come from storage and may be transient.
        if (
            isinstance(error, _DECOMPRESSION_ERRORS)
            or str(error) == "Invalid data stream"
        ):
            raise CorruptArchiveError(f"damaged {ending} file: {error}") from error
        raise


@contextmanager
def compressing(
    target: BinaryIO, ending: str, size: int | None = None
) -> Iterator[BinaryIO]:
    """Yield a stream that compresses into ``target`` using the codec for the file extension ``ending``.

    :param size: uncompressed size in bytes, if known. Lets xz use a smaller dictionary for small files, where
        initialising the default dictionary takes longer than the compression itself.
    """
    if ending == ".zip":
        with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as archive:
            with archive.open(_ZIP_MEMBER, "w", force_zip64=True) as member:
                yield member
    elif ending == ".xz" and size is not None and size < _USUAL_XZ_WINDOW:
        xz_filter = {
            "id": lzma.FILTER_LZMA2,
            "preset": lzma.PRESET_DEFAULT,
            "dict_size": max(size, _LEAST_XZ_WINDOW),
        }
        with lzma.open(target, "wb", filters=[xz_filter]) as stream:
            yield stream
    else:
        with _STREAM_FORMATS[ending].open(target, "wb") as stream:
            yield stream


def _open_single_member(source: BinaryIO) -> BinaryIO:
    try:
        archive = zipfile.ZipFile(source)
        if len(members := archive.infolist()) != 1:
            raise zipfile.BadZipFile(f"it has {len(members)} members instead of one")
        if members[0].header_offset < 0:
            raise zipfile.BadZipFile("its beginning is missing")
        return archive.open(members[0])
    except (RuntimeError, UnicodeError) as error:
        raise zipfile.BadZipFile(error) from error
