"""Table locations that encode several folders, or a subset of their files, as one Hadoop glob.

A location is a list of *parts*. A part is a file, a folder, or a path prefix ending in `*`. This
lets a single catalog update replace some of a table's files while leaving the rest in place.
"""

from __future__ import annotations

import re
import sys
from bisect import bisect_left
from collections.abc import Collection, Sequence
from itertools import groupby
from os.path import commonprefix
from urllib.parse import unquote

# The Hive metastore limits a location to 4,000 characters.
MAX_LENGTH = 3500

_PLAIN_PART = re.compile(r"(?P<system>[\w+.-]+:(//[^/]*)?)/[^{},*?\[\]\\]+\*?")
_GLOB = re.compile(r"(?P<common>[^{}]*)\{(?P<choices>.*,.*)\}")
_GLOB_ALTERNATIVE = re.compile(r"(?:[^{},]|\{[^{}]*\})+")


def as_path(uri: str) -> str:
    """Convert a file URI reported by Spark to the path format used by the catalog."""
    return unquote(uri).replace(":///", ":/", 1)


def join(parts: Sequence[str]) -> str | None:
    """Combine fully qualified parts into one location, preserving their order.

    Return None if they are on different file systems or contain reserved glob characters.
    """
    if len(parts) == 1:
        return parts[0]
    matches = [_PLAIN_PART.fullmatch(part) for part in parts]
    if not all(matches) or len({match["system"] for match in matches}) > 1:
        return None
    by_folder = [list(group) for _, group in groupby(parts, _parent)]
    return _build_brace_glob([_build_brace_glob(group) for group in by_folder])


def _build_brace_glob(choices: list[str]) -> str:
    if len(choices) == 1:
        return choices[0]
    prefix = commonprefix([choice.partition("{")[0][:-1] for choice in choices])
    return (
        prefix + "{" + ",".join(choice.removeprefix(prefix) for choice in choices) + "}"
    )


def split(location: str) -> list[str]:
    """Split a location into its parts. This is the inverse of `join`."""
    match = _GLOB.fullmatch(location)
    if not match:
        return [location]
    choices = _GLOB_ALTERNATIVE.findall(match["choices"])
    return [match["common"] + part for choice in choices for part in split(choice)]


def covers_path(part: str, path: str) -> bool:
    """Return whether `part` includes `path`, which may be a file or another part."""
    return path == part or path.startswith(
        part[:-1] if part.endswith("*") else f"{part}/"
    )


def without(
    parts: Sequence[str], all_files: Collection[str], excluded_files: Collection[str]
) -> list[str]:
    """Return parts that cover `all_files` except for `excluded_files`.

    `all_files` must list every file covered by `parts`. A part with no excluded files is unchanged.
    Any other is replaced by the shortest prefixes that distinguish its remaining files from the
    excluded ones, so the result grows with the number of exclusions rather than the table size.
    """
    excluded = sorted(excluded_files)
    remaining = sorted(set(all_files) - set(excluded_files))
    retained_parts = []
    for part in parts:
        part_remaining = _covered_files(part, remaining)
        part_excluded = _covered_files(part, excluded)
        if part_remaining and not part_excluded:
            retained_parts.append(part)
            continue
        for path in part_remaining:
            if not retained_parts or not covers_path(retained_parts[-1], path):
                index = bisect_left(part_excluded, path)
                neighbours = part_excluded[max(index - 1, 0) : index + 1]
                prefix_len = max(
                    len(commonprefix([path, other])) for other in neighbours
                )
                retained_parts.append(
                    path if prefix_len == len(path) else f"{path[: prefix_len + 1]}*"
                )
    return retained_parts


def _covered_files(part: str, sorted_files: list[str]) -> list[str]:
    prefix = part.removesuffix("*")
    start, stop = (
        bisect_left(sorted_files, prefix + suffix)
        for suffix in ("", chr(sys.maxunicode))
    )
    return [path for path in sorted_files[start:stop] if covers_path(part, path)]


def replace_files_in_location(
    parts: Sequence[str],
    all_files: Collection[str],
    replaced_files: Collection[str],
    folder: str,
) -> tuple[str, set[str]]:
    """Return a location in which `folder` replaces some files, and the set of replaced files.

    The set contains `replaced_files` and, if the location would be too long, the files in the
    smallest folders.
    """
    replaced_files = set(replaced_files)
    remaining_by_folder = groupby(
        sorted(set(all_files) - replaced_files, key=_parent), _parent
    )
    smallest_first = sorted((list(group) for _, group in remaining_by_folder), key=len)
    folder_count = 1
    while retained_parts := without(parts, all_files, replaced_files):
        location = join([*retained_parts, folder])
        if location and len(location) <= MAX_LENGTH:
            return location, replaced_files
        replaced_files.update(*smallest_first[:folder_count])
        folder_count *= 2
    return folder, replaced_files


def _parent(path: str) -> str:
    return path.rpartition("/")[0]
