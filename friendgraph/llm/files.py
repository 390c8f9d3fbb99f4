"""Binary files in the shared folder, written and read by tasks."""

from __future__ import annotations

import uuid

from pyarrow import fs


def create(folder: str, suffix: str):
    """A new file's path and its output stream.

    The name is unique to the attempt: what a lost or repeated task wrote is
    never listed, as only the rows of finished tasks name files.
    """
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root)
    name = f"{uuid.uuid4().hex}{suffix}"
    return f"{folder.rstrip('/')}/{name}", store.open_output_stream(f"{root.rstrip('/')}/{name}", compression=None)


def open_file(path: str):
    """Random access to a file."""
    store, name = fs.FileSystem.from_uri(path)
    return store.open_input_file(name)
