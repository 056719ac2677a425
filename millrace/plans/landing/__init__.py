"""Landing zone jobs: file inventory and content audits."""
