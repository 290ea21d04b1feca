"""ZIP archives of notice files, unpacked on executors.

Each archive is one row (``archive_name``, ``content`` bytes). ``inspect_archives`` opens every
archive in a Python worker with the standard ``zipfile`` module and returns, per archive,
whether it is readable (every member decompresses with a correct checksum), the member names
of its directory, the members that decompressed, those that failed (null if the members can't
even be listed) and a failure reason. An optional password is
used only inside the workers; it is never written to output or logs.
"""

from __future__ import annotations

import io
import sys
import zipfile

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Runs in Python workers; ship the code with the job so executors need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

INSPECT_SCHEMA = (
    "archive_name string, readable boolean, names array<string>, "
    "good array<struct<member:string,content:binary>>, failed array<string>, reason string"
)


def _inspect(content: bytes, pwd: bytes | None):
    """``(readable, names, good_members, failed_members, reason)`` of one archive."""
    try:
        zf = zipfile.ZipFile(io.BytesIO(content))
    except Exception as exc:
        return False, [], [], None, f"unreadable archive: {type(exc).__name__}"
    names, good, failed, errors = [], [], [], []
    for info in zf.infolist():
        if info.is_dir():
            continue
        names.append(info.filename)
        try:
            good.append({"member": info.filename, "content": zf.read(info, pwd=pwd)})
        except Exception as exc:
            kind = "encrypted member needs a decoder or password" if info.flag_bits & 0x1 else type(exc).__name__
            failed.append(info.filename)
            errors.append(f"{info.filename}: {kind}")
    if not names:
        return False, [], [], [], "archive holds no file"
    return not errors, names, good, sorted(failed), "; ".join(errors) or None


def _inspect_batches(password: str | None, keep: tuple[str, ...]):
    pwd = password.encode("utf-8") if password else None

    def run(batches):
        for pdf in batches:
            # One archive at a time: only its own members are held unpacked.
            for i, content in enumerate(pdf["content"]):
                found = pd.DataFrame(
                    [_inspect(bytes(content or b""), pwd)], columns=["readable", "names", "good", "failed", "reason"]
                )
                known = pdf.iloc[i : i + 1][["archive_name", *keep]].reset_index(drop=True)
                yield pd.concat([known, found], axis=1)

    return run


def inspect_archives(archives: DataFrame, password: str | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Per archive: ``archive_name, readable, names, good, failed, reason`` (see module docstring), and
    the columns ``keep`` as they are."""
    rows = archives.select("archive_name", *keep, "content")
    kept = "".join(f", {c} {rows.schema[c].dataType.simpleString()}" for c in keep)
    return rows.mapInPandas(_inspect_batches(password, keep), INSPECT_SCHEMA + kept)
