"""Rate ingestion: downloads, the release feed, parameters and the stored panel."""
