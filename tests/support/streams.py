"""Helpers for simulating a streaming job crash."""

from pathlib import Path

from clickmill.streaming.sinks import StreamTarget


def delete_last_commit(target: StreamTarget) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing and committing a batch."""
    commits_dir = Path(target.checkpoint, "commits")
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    for file in [
        *commits_dir.glob(f"{last_batch_id}*"),
        *commits_dir.glob(f".{last_batch_id}.*"),
    ]:
        file.unlink()
