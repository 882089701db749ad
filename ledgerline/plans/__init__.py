"""The bank's jobs: loads, snapshots, requests, reports, loan analytics and feed checks."""
