"""Streaming jobs that update tables incrementally as request files arrive.

A job monitors ``inbox_dir`` for new files; without one it replays the logs in ``data_dir`` in
several batches. When restarted with the same ``output_dir``, it resumes from its checkpoint.

Late and duplicate requests can arrive after an unbounded delay, so no job uses a watermark, which
would drop rows. State is persisted on disk, in the state store or in the published tables.
"""
