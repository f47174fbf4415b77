SELECT count(*) AS shared_course_count FROM ${shared_course_ids}
