"""Failure injection helpers for streaming recovery tests."""

from __future__ import annotations

from pathlib import Path


def delete_last_commit(checkpoint_dir: Path) -> None:
    """Delete the latest commit file to simulate a crash after the batch's output was written."""
    commits_dir = checkpoint_dir / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
