"""Exchange large arrays between tasks through shared scratch storage."""

from __future__ import annotations

import io
import uuid
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np

from nichegrid.storage import SharedFolder


@dataclass(frozen=True)
class SharedArrays:
    """Named arrays stored in a file. Unlike broadcast variables or task results, they use no driver JVM memory."""

    folder: SharedFolder
    name: str

    @classmethod
    def save(
        cls, folder: SharedFolder, arrays: Mapping[str, np.ndarray]
    ) -> SharedArrays:
        """Write the arrays to a new, uniquely named file, so that attempts of the same task cannot collide."""
        np.savez(buffer := io.BytesIO(), **arrays)
        with folder.create(name := f"{uuid.uuid4().hex}.npz") as file:
            file.write(buffer.getbuffer())
        return cls(folder, name)

    def load(self) -> dict[str, np.ndarray]:
        with self.folder.open(self.name) as file, np.load(file) as arrays:
            return dict(arrays)
