"""Feature transforms that are fitted to data.

Each has a ``fit`` step that returns a small object and a separate step that applies it, so that
serving can reuse the exact parameters fitted in training. All of them can be saved and loaded.
"""
