"""Emergency incidents: monthly CSVs to silver, quarantine, a star schema and a feature panel."""
