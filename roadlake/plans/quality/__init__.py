"""Quality audits for ingested data and sensors."""
