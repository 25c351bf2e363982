"""Reading and writing plain files from within tasks, on any shared file system that Arrow knows."""

import posixpath
import uuid

from pyarrow import fs


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and the path within it, for a full path as Hadoop prints it: with scheme, not escaped."""
    scheme, _, rest = path.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    authority, _, inner = rest.removeprefix("//").partition("/")
    file_system, root = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    )
    return file_system, posixpath.join(root, inner)


def make_temp_name(name: str) -> str:
    """A hidden name that no other attempt of the same task will use."""
    return f".{name}.{uuid.uuid4().hex}.tmp"


def commit_file(folder: str, temporary: str, name: str) -> None:
    """Give a finished file its final name. A retry that finds this done does nothing."""
    file_system, inner = resolve_filesystem(folder)
    source, target = file_system.get_file_info(
        [f"{inner}/{temporary}", f"{inner}/{name}"]
    )
    if source.is_file or not target.is_file:
        file_system.move(source.path, target.path)
