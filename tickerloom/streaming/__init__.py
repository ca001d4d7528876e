"""Streaming jobs that incrementally update an output as new files arrive in an input table.

Late rows and corrections are always processed, so there are no watermarks. Rerunning a job with
the same `output_dir` resumes from the checkpoint there. Each job returns its stored output.
"""
