"""What a worker remembers between texts, in bounded memory."""

from __future__ import annotations

from collections.abc import Hashable


class Recent(dict):
    """A dict that sheds the entries not used since it was last full."""

    #: Entries in use before the others are shed; as many older ones are kept.
    limit = 50_000

    def __init__(self) -> None:
        super().__init__()
        self.older: dict = {}

    def absent(self, keys: set[Hashable]) -> list:
        """Those of keys that are in neither generation; older ones become recent again."""
        if len(self) > self.limit:
            self.older = dict(self)
            self.clear()
        new = []
        for key in keys - self.keys():
            value = self.older.get(key)
            if value is None:
                new.append(key)
            else:
                self[key] = value
        return new

    def keep(self, key: Hashable, value: object) -> None:
        if len(self) > self.limit:
            self.older = dict(self)
            self.clear()
        self[key] = value
