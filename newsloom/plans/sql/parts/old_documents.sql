SELECT grp, id FROM documents WHERE is_old
