"""Files in storage that all executors and the driver share."""

from __future__ import annotations

import contextlib
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs


def located(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and the path of a folder or file named as Spark names it."""
    return fs.FileSystem.from_uri(re.sub(r"^(file:/*)?/", "file:///", uri))


@contextlib.contextmanager
def new_file(uri: str) -> Iterator[pa.NativeFile]:
    """A file that appears under its name only when it is complete.

    A task that is run again, or twice at once, replaces the file by an
    equal one; one that fails leaves nothing behind.
    """
    system, path = located(uri)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    part = f"{path}.{uuid.uuid4().hex}"
    try:
        with system.open_output_stream(part) as out:
            yield out
    except BaseException:
        system.delete_file(part)
        raise
    system.move(part, path)


def open_file(uri: str) -> pa.NativeFile:
    system, path = located(uri)
    return system.open_input_file(path)
