"""File-to-file refresh pipeline that processes multiple accounts in one run."""
