"""Results remembered per distinct string, for work on texts whose words repeat."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

#: Characters that Python takes for white space and Unicode does not.
ODD_SPACES = "\x1c\x1d\x1e\x1f"
WHITE = re.compile("[^\\S\x1c-\x1f]+")


def chunks(text: str | None) -> list[str]:
    """The pieces of a text between white space."""
    if not text:
        return []
    if any(c in text for c in ODD_SPACES):
        return [x for x in WHITE.split(text) if x]
    return text.split()


class Remembered(dict):
    """Values by string, computed for many new strings at once.

    It holds up to twice ``limit`` strings. When the newer half is full, it becomes the older one;
    strings of the older half that are asked for again move over, so common ones stay.
    """

    def __init__(self, compute: Callable[[list[str]], Iterable], limit: int = 250_000):
        super().__init__()
        self.compute, self.limit, self.older, self.wanted = compute, limit, {}, []

    def __missing__(self, key: str):
        value = self.older.get(key)
        if value is None:
            self.wanted.append(key)
        else:
            self[key] = value
        return value

    def values_of(self, lists: list[list[str]]) -> list[list]:
        """The values of the strings in each list; ``compute`` must not return None for any."""
        found = [list(map(self.__getitem__, strings)) for strings in lists]
        new, self.wanted = list(set(self.wanted)), []
        fresh = dict(zip(new, self.compute(new), strict=True)) if new else {}
        if len(self) + len(new) > self.limit:
            self.older = dict(self)
            self.clear()
        self.update(fresh)
        return [
            [fresh[s] if v is None else v for v, s in zip(values, strings)] if None in values else values
            for values, strings in zip(found, lists)
        ] if new else found


_made: dict = {}


def only(make: Callable, *args):
    """The object made from these arguments. A Python process keeps one such object with its memory of
    words; the one before it, from an earlier stage of work, is dropped."""
    key = (make, *args)
    if key not in _made:
        _made.clear()
        _made[key] = make(*args)
    return _made[key]


def in_groups(texts: Iterable[str | None], chars: int = 2_000_000) -> Iterator[list[str | None]]:
    """Texts in groups of about so many characters, which bounds what a group needs in memory."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text or "")
        if size >= chars:
            yield group
            group, size = [], 0
    if group:
        yield group
