"""DataFrame -> DataFrame transforms: reports, alerts, raw files, messages and sketches."""
