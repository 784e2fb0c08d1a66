"""Jobs that read from and write to folders: the analysis stages, the full pipeline and table maintenance."""
