"""Keep a failure to the part of a job that has it."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame

from malltide.session import checkpointed

log = logging.getLogger(__name__)


def all_or_apart(whole: Callable[[], DataFrame], parts: Mapping[str, Callable[[], DataFrame]]) -> tuple[DataFrame | None, list[str]]:
    """The written result of ``whole``, or of those ``parts`` that work; and the names of the others.

    One job serves all parts as long as nothing fails. Only after a failure is each
    part written by itself, so that the others get through. None is returned if
    every part fails.
    """
    try:
        return checkpointed(whole()), []
    except Exception:
        log.warning("a job over %d parts failed; running them one by one", len(parts), exc_info=True)
    done, failed = [], []
    for name, part in parts.items():
        try:
            done.append(checkpointed(part()))
        except Exception:
            log.warning("%s failed and is left out", name, exc_info=True)
            failed.append(name)
    return (reduce(DataFrame.unionByName, done) if done else None), failed
