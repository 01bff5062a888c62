SELECT tax_id, annotation[-1].accession AS accession, annotation[-1].species AS species,
    annotation[-1].annotation.gtf AS gtf_url, annotation[-1].view_in_browser AS browser_url,
    coalesce(len(annotation), 0) AS n_annotations
FROM genome_catalog
