"""Landing topics in the lake."""
