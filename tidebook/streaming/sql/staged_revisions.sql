-- reads usable_revisions in place of raw_figures
SELECT * FROM judged_figures WHERE change_kind = 'set' AND outcome = 'kept'
