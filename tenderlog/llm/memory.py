"""Bounds for what Python workers remember between and within tasks."""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache
from typing import TypeVar

Made = TypeVar("Made")


@lru_cache(maxsize=1)
def kept(make: Callable[..., Made], *args) -> Made:
    """``make(*args)``, kept from task to task until this worker needs something else."""
    return make(*args)


def forget_rare(known: dict, limit: int) -> bool:
    """Empty the newer half of a memory that holds over ``limit`` words, and tell whether it did.

    Frequent words are met early, so most of what goes are words that occur once.
    """
    if len(known) <= limit:
        return False
    while len(known) > limit // 2:
        known.popitem()
    return True
