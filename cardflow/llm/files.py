"""Binary files written and read by tasks, in any storage that has a URI.

Spark has no writer for raw binary formats, so tasks write such files
themselves.  Every attempt writes a file of its own name; a table that Spark
commits then names the files of the attempts that succeeded, and only those are
ever read.  A task may thus run twice, or die half way, without harm.
"""

from __future__ import annotations

import uuid

from pyarrow import fs


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder; makes the folder."""
    if "://" in uri:
        system, path = fs.FileSystem.from_uri(uri)
    elif uri.startswith("file:"):
        system, path = fs.LocalFileSystem(), uri.removeprefix("file:")
    else:
        system, path = fs.LocalFileSystem(), uri
    system.create_dir(path, recursive=True)
    return system, path


def attempt_name(stem: str, suffix: str) -> str:
    """A file name that no other attempt uses."""
    return f"{stem}-{uuid.uuid4().hex[:12]}{suffix}"
