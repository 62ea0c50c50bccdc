"""Load jobs: day selection, storage, retention and publishing."""
