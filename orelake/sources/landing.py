"""Unpack an archive of landing files (rows of file_path, folder and body) into directories.

Source paths are untrusted. Each is encoded into a name that cannot escape its directory, be
treated as hidden by Spark or be mistaken for a compressed file. `delivered_path` decodes it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orelake.sources.location import Location

_NAME_LENGTH = 200


def delivered_path(file_path: Column) -> Column:
    """Decode an unpacked file's original source path. Use this as a Source's `name_file`."""
    return F.url_decode(
        F.translate(F.substring_index(file_path, "/@@", -1), "~/@", "%")
    )


def _encode_unpacked_file_name(source_path: Column | str) -> Column:
    escaped = F.translate(
        F.replace(F.url_encode(source_path), F.lit("*"), F.lit("%2A")), "%", "~"
    )
    chunked_path = F.regexp_replace(escaped, f"(.{{{_NAME_LENGTH}}})(?=.)", "$1/@")
    return F.concat(F.lit("@@"), chunked_path, F.lit("@"))


def unpack(archive: DataFrame, root: str, subfolders: Mapping[str, str]) -> None:
    """Write the files of each archive folder in `subfolders` to its mapped subfolder of `root`.

    Files are written on the executors. Each write is atomic, even when tasks are retried.
    """
    location = Location(archive.sparkSession, root)
    for name in ("_incoming", *subfolders.values()):
        (location / name).make_folder()
    uri = location.arrow_uri
    target_dirs = dict(subfolders)

    def write_files(batches):
        from uuid import uuid4

        from pyarrow.fs import FileSystem

        file_system, base_path = FileSystem.from_uri(uri)
        created_dirs = set()
        for batch in batches:
            for folder, name, body in zip(*batch.columns):
                temp_path = f"{base_path}/_incoming/{uuid4().hex}"
                with file_system.open_output_stream(
                    temp_path, compression=None
                ) as stream:
                    stream.write(body.as_buffer())
                target_path = (
                    f"{base_path}/{target_dirs[folder.as_py()]}/{name.as_py()}"
                )
                if (parent_dir := target_path.rpartition("/")[0]) not in created_dirs:
                    file_system.create_dir(parent_dir)
                    created_dirs.add(parent_dir)
                file_system.move(temp_path, target_path)
            yield batch.select(["name"])

    selected_files = archive.filter(F.col("folder").isin(list(target_dirs)))
    output_files = selected_files.select(
        "folder", _encode_unpacked_file_name("file_path").alias("name"), "body"
    )
    output_files.mapInArrow(write_files, "name string").write.format("noop").mode(
        "append"
    ).save()
