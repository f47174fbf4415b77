SELECT course_a, course_b, in_both AS shared_students, in_both / in_either AS overlap
FROM ${course_pair_counts}
