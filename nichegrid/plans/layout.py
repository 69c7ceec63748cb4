"""Directory layout of the job outputs, which downstream jobs read as their inputs."""

from __future__ import annotations


class Layout:
    """The paths under one output folder."""

    def __init__(self, folder: str) -> None:
        self.folder = folder
        self.species = f"{folder}/species"
        self.density = f"{folder}/density"
        self.snapshot = f"{folder}/snapshot"
        self.counts = f"{folder}/counts"
        self.checkpoints = f"{folder}/checkpoints"
        self.skipped_checkpoints = f"{folder}/skipped_checkpoints"
        self.field = f"{folder}/field"
        self.catalog = f"{folder}/catalog"
        self.published = f"{folder}/published"
        self.digests = f"{folder}/digests"
        self.tiles = f"{folder}/sst"
        self.runs = f"{folder}/runs"
        self.updates = f"{folder}/updates"
