"""Files that tasks write to and read from the cluster's shared storage.

Paths are those Spark uses (``file:///...``, ``s3://...``, ``hdfs://...`` or a plain
absolute path); pyarrow opens them in the task.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import fs


@contextmanager
def written(path: str) -> Iterator:
    """A stream to a new file that appears at ``path`` only once it is complete, so
    a task that is lost or run twice leaves no half-written file there."""
    store, at = fs.FileSystem.from_uri(path)
    store.create_dir(at.rpartition("/")[0], recursive=True)
    part = f"{at}.{uuid.uuid4().hex}.part"
    with store.open_output_stream(part, compression=None) as out:
        yield out
    store.move(part, at)


def opened(path: str):
    """The file at ``path``, for reading at any position."""
    store, at = fs.FileSystem.from_uri(path)
    return store.open_input_file(at)
